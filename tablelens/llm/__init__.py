"""Preparation of training text for language models: deduplication,
decontamination, filtering, packing and archive records.

Every operator takes a DataFrame and column names, and reads nothing but
those columns, so extra columns of any name do no harm.
"""
