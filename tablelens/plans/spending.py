"""Card-spending jobs: validation and ingest, profiles, the district by
industry matrix, its latent factors, and industry recommendations.

Data flow (all lazy until a small model-sized result is needed):

1. ``classify_spend`` canonicalises district (lookup join, broadcast only
   after a size check) and industry (fixed list), and gives every invalid
   record the first reason that applies.
2. ``valid_spend`` keeps valid rows, projects the needed columns, and drops
   repeated deliveries by ``txn_id`` (one shuffle on a near-unique key, so
   the hot district does not concentrate work).
3. ``spend_matrix`` aggregates to district x industry totals (partial
   aggregation before the shuffle), pivots with explicit industry labels,
   and checkpoints the tiny matrix so later passes never rescan the raw
   table.
4. ``SpendFactors`` standardises log spend per industry, takes the
   uncentred SVD from one X^T X aggregate, and expresses scores and the
   rank-k reconstruction as column expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import clean_label, div_or_zero, pct_half_even
from tablelens.operators.decompose import FactorModel, fit_svd
from tablelens.operators.encode import fit_level_slots
from tablelens.operators.relational import join_lookup, ranked_shares
from tablelens.session import cut_lineage, work_dir
from tablelens.sources.tables import load_table, read_declared

# The 14 major industries, in canonical lower snake case.
INDUSTRIES = (
    "dining", "fuel", "education", "beauty", "apparel", "auto", "groceries",
    "retail", "medical", "ecommerce", "home_services", "appliances_furniture",
    "sports_leisure", "travel_transport",
)

# Quarantine reasons, in the order they are tested.
REASONS = ("null_district", "unknown_district", "null_industry", "unknown_industry",
           "null_amount")

CLEAN_COLUMNS = ["txn_id", "txn_ts", "loaded_at", "district", "industry", "merchant_id",
                 "card_kind", "amount", "n_uses"]

VARIANCE_TARGET = 0.9
TOP_N = 3


def classify_spend(raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Attach canonical district and industry and a quarantine ``reason``.

    ``reason`` is NULL for valid records; otherwise the first failed check.
    Raw columns are kept as delivered.
    """
    lookup = districts.select(
        F.lower(F.col("district_name")).alias("_district_key"),
        F.col("district_name").alias("canon_district"))
    keyed = raw.withColumn("_district_key", F.lower(F.trim(F.col("district"))))
    joined = join_lookup(keyed, lookup, "_district_key", "left").drop("_district_key")
    industry = clean_label("industry")
    known = industry.isin(*INDUSTRIES)
    reason = (F.when(F.col("district").isNull(), F.lit("null_district"))
              .when(F.col("canon_district").isNull(), F.lit("unknown_district"))
              .when(F.col("industry").isNull(), F.lit("null_industry"))
              .when(~known, F.lit("unknown_industry"))
              .when(F.col("amount").isNull(), F.lit("null_amount")))
    return (joined
            .withColumn("canon_industry", F.when(known, industry))
            .withColumn("reason", reason))


def valid_spend(classified: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid records with canonical labels, one row per ``txn_id``."""
    cols = columns or CLEAN_COLUMNS
    picked = []
    for c in cols:
        if c == "district":
            picked.append(F.col("canon_district").alias("district"))
        elif c == "industry":
            picked.append(F.col("canon_industry").alias("industry"))
        else:
            picked.append(F.col(c))
    return (classified.where(F.col("reason").isNull())
            .select(*picked)
            .dropDuplicates(["txn_id"]))


def load_classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_spend(read_declared(spark, base_dir, "card_spend"),
                          read_declared(spark, base_dir, "districts"))


# ---------------------------------------------------------------- ingest

def ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Validate, quarantine and de-duplicate card spending; write both tables.

    The clean table is partitioned by spend month. Both writes overwrite
    their target, and the clean one replaces partitions dynamically, so a
    re-run or a resumed run yields exactly the same files' content.
    """
    classified = load_classified(spark, base_dir)
    clean = (valid_spend(classified)
             .withColumn("spend_month", F.date_format("txn_ts", "yyyy-MM")))
    clean_path = f"{out_dir}/card_spend_clean"
    quarantine_path = f"{out_dir}/card_spend_quarantine"
    (clean.repartition("spend_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("spend_month").parquet(clean_path))
    raw_cols = [c for c in read_declared(spark, base_dir, "card_spend").columns]
    (classified.where(F.col("reason").isNotNull()).select(*raw_cols, "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    return {"clean": clean_path, "quarantine": quarantine_path}


def _run_dir(spark: SparkSession, base_dir: str, job: str) -> str:
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{tag}"


def card_spend_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean card-spending table (one row per valid txn_id), written then read back."""
    paths = ingest(spark, base_dir, _run_dir(spark, base_dir, "card_spend_ingest"))
    return spark.read.parquet(paths["clean"]).select(*CLEAN_COLUMNS)


def card_spend_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per reason, counting repeated deliveries each time."""
    bad = load_classified(spark, base_dir).where(F.col("reason").isNotNull())
    return bad.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("txn_id").alias("n_distinct_txn"))


# ---------------------------------------------------------------- profiles

CATEGORY_FIELDS = ("district", "industry", "card_kind")


def category_frequencies(df: DataFrame, fields: list[str]) -> DataFrame:
    """Count of each value (NULL included) per field with its percent of all rows."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("category"))
        for f in fields])).alias("kv")).select("kv.field", "kv.category")
    counts = stacked.groupBy("field", "category").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("field").agg(F.sum("count").alias("_total"))
    return (counts.join(totals, "field")
            .withColumn("rate_pct", pct_half_even(F.col("count"), F.col("_total")))
            .drop("_total"))


def category_extremes(freq: DataFrame) -> DataFrame:
    """Most and least frequent category per field; ties to the smaller name, NULL first."""
    key_most = F.struct(-F.col("count"), F.col("category").isNotNull(),
                        F.coalesce(F.col("category"), F.lit("")), F.col("rate_pct"),
                        F.col("category").alias("cat"))
    key_least = F.struct(F.col("count"), F.col("category").isNotNull(),
                         F.coalesce(F.col("category"), F.lit("")), F.col("rate_pct"),
                         F.col("category").alias("cat"))
    agg = freq.groupBy("field").agg(F.min(key_most).alias("m"), F.min(key_least).alias("l"))
    return agg.select(
        "field",
        F.col("m.cat").alias("most_category"), F.col("m.rate_pct").alias("most_pct"),
        F.col("l.cat").alias("least_category"), F.col("l.rate_pct").alias("least_pct"))


def card_spend_category_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_declared(spark, base_dir, "card_spend")
    return category_frequencies(raw, list(CATEGORY_FIELDS))


def card_spend_category_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_extremes(card_spend_category_frequencies(spark, base_dir))


def card_spend_numeric_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per industry: exact count/mean/min/max and approximate quartiles of amount
    and n_uses, with Tukey outliers counted against the approximate fences.

    Quartiles come from ``percentile_approx`` (a mergeable sketch), so a
    huge or skewed group is summarised by partial aggregates, not sorted.
    """
    from tablelens.operators.profile import approx_numeric_profile
    raw = read_declared(spark, base_dir, "card_spend")
    keyed = raw.select(clean_label("industry").alias("industry"), "amount", "n_uses")
    return approx_numeric_profile(keyed, ["industry"], ["amount", "n_uses"])


# ---------------------------------------------------------------- the matrix

def spend_totals(valid: DataFrame) -> DataFrame:
    return valid.groupBy("district", "industry").agg(F.sum("amount").alias("total_amount"))


@dataclass
class SpendMatrix:
    """District rows x industry columns of total spend, plus its scaled form."""

    wide: DataFrame            # district, <industry...> totals (0 where none)
    industries: list[str]

    def long(self) -> DataFrame:
        return self.wide.unpivot("district", self.industries, "industry", "total_amount")


def spend_matrix(spark: SparkSession, base_dir: str) -> SpendMatrix:
    return matrix_of(valid_spend(load_classified(spark, base_dir), ["txn_id", "district", "industry", "amount"]))


def matrix_of(valid: DataFrame) -> SpendMatrix:
    totals = cut_lineage(spend_totals(valid))
    # The label set is bounded by the validation list, so collecting it is safe.
    industries = sorted(totals.agg(F.collect_set("industry")).first()[0] or [])
    wide = (totals.groupBy("district").pivot("industry", industries)
            .agg(F.first("total_amount"))
            .fillna(0.0, subset=industries))
    return SpendMatrix(cut_lineage(wide), industries)


@dataclass
class SpendFactors:
    matrix: SpendMatrix
    scaled: DataFrame          # district, z_<industry> columns
    log_mean: dict[str, float]
    log_std: dict[str, float]
    model: FactorModel
    k: int

    @property
    def zcols(self) -> list[str]:
        return [f"z_{c}" for c in self.matrix.industries]

    def loadings(self) -> np.ndarray:
        return self.model.components

    def affinity_wide(self) -> DataFrame:
        """District rows with the rank-k reconstruction of every industry."""
        cols = self.model.reconstruction_columns(self.k, self.matrix.industries)
        return self.scaled.select("district", *cols)

    def affinity_long(self) -> DataFrame:
        """(district, industry, affinity, rank) with rank 1 = best, ties by name."""
        long = self.affinity_wide().unpivot("district", self.matrix.industries,
                                            "industry", "affinity")
        w = Window.partitionBy("district").orderBy(F.col("affinity").desc(),
                                                  F.col("industry").asc())
        return long.withColumn("rank", F.row_number().over(w))

    def scores_long(self) -> DataFrame:
        names = [str(f + 1) for f in range(self.k)]
        wide = self.scaled.select("district", *self.model.score_columns(self.k, names))
        return (wide.unpivot("district", names, "factor", "score")
                .withColumn("factor", F.col("factor").cast("int")))


def log_scaled(matrix: SpendMatrix) -> tuple[DataFrame, dict[str, float], dict[str, float]]:
    """ln(1 + total) per cell, standardised per industry over districts."""
    inds = matrix.industries
    logged = matrix.wide.select("district", *[
        F.log1p(F.col(c)).alias(f"log_{c}") for c in inds])
    stats = logged.agg(*[F.avg(f"log_{c}").alias(f"m_{c}") for c in inds],
                       *[F.stddev_pop(f"log_{c}").alias(f"s_{c}") for c in inds]).first()
    mean = {c: stats[f"m_{c}"] for c in inds}
    std = {c: stats[f"s_{c}"] for c in inds}
    zs = []
    for c in inds:
        m, s = mean[c], std[c]
        if m is None or s is None or s == 0:
            zs.append(F.when(F.col(f"log_{c}").isNotNull(), F.lit(0.0)).alias(f"z_{c}"))
        else:
            zs.append(((F.col(f"log_{c}") - m) / s).alias(f"z_{c}"))
    return logged.select("district", *[f"log_{c}" for c in inds], *zs), mean, std


def spend_factors(spark: SparkSession, base_dir: str,
                  threshold: float = VARIANCE_TARGET) -> SpendFactors:
    return factors_of(spend_matrix(spark, base_dir), threshold)


def factors_of(matrix: SpendMatrix, threshold: float = VARIANCE_TARGET) -> SpendFactors:
    scaled, mean, std = log_scaled(matrix)
    zcols = [f"z_{c}" for c in matrix.industries]
    # A cell whose log is undefined (net refunds) enters the factoring at the mean.
    filled = scaled.select("district", *[F.coalesce(F.col(z), F.lit(0.0)).alias(z)
                                         for z in zcols])
    filled = cut_lineage(filled)
    model = fit_svd(filled, zcols)
    return SpendFactors(matrix, filled, mean, std, model, model.rank_for(threshold))


def district_industry_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return spend_matrix(spark, base_dir).long()


def district_spend_matrix_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    matrix = spend_matrix(spark, base_dir)
    scaled, _, _ = log_scaled(matrix)
    inds = matrix.industries
    joined = matrix.wide.join(scaled, "district")
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("industry"), F.col(c).alias("total_amount"),
                 F.col(f"log_{c}").alias("log_value"), F.col(f"z_{c}").alias("z"))
        for c in inds])).alias("cell")
    return joined.select("district", cells).select("district", "cell.*")


def _small_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def district_spend_svd_values(spark: SparkSession, base_dir: str) -> DataFrame:
    sf = spend_factors(spark, base_dir)
    rows = [(f + 1, float(np.sqrt(v)), sf.k) for f, v in enumerate(sf.model.eigenvalues)]
    return _small_frame(spark, rows, "factor int, singular_value double, k_90 int")


def district_spend_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    sf = spend_factors(spark, base_dir)
    cum = sf.model.cumulative
    rows = [(f + 1, float(r), float(cum[f]), f < sf.k) for f, r in enumerate(sf.model.ratios)]
    return _small_frame(spark, rows, "component int, explained_variance_ratio double, "
                                     "cumulative_explained_variance double, chosen boolean")


def district_factor_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return spend_factors(spark, base_dir).scores_long()


def district_industry_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return spend_factors(spark, base_dir).affinity_long() \
        .withColumn("rank", F.col("rank").cast("int"))


def recommend(affinity: DataFrame, top: int = TOP_N) -> DataFrame:
    """Pivot each district's ``top`` best industries into rank1..rankN columns."""
    best = affinity.where(F.col("rank") <= top)
    return best.groupBy("district").agg(*[
        F.max(F.when(F.col("rank") == r, F.col("industry"))).alias(f"rank{r}")
        for r in range(1, top + 1)])


def district_industry_recommend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three best-fitting industries per district; the table is written, then read."""
    out = recommend(spend_factors(spark, base_dir).affinity_long())
    path = _run_dir(spark, base_dir, "district_industry_recommend") + "/recommendations"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def card_spend_affinity_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid record with the fitted affinity of its (district, industry) cell."""
    sf = spend_factors(spark, base_dir)
    cells = sf.affinity_long().select("district", "industry", "affinity")
    valid = valid_spend(load_classified(spark, base_dir),
                        ["txn_id", "district", "industry", "amount"])
    return join_lookup(valid, cells, ["district", "industry"], "left") \
        .select("txn_id", "district", "industry", "amount", "affinity")


def card_spend_loadings_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid record with the chosen factors' loadings of its industry, factor 1 first."""
    sf = spend_factors(spark, base_dir)
    rows = [(c, [float(x) for x in v[:sf.k]]) for c, v in zip(sf.matrix.industries, sf.loadings())]
    loadings = spark.createDataFrame(rows, "industry string, loadings array<double>")
    valid = valid_spend(load_classified(spark, base_dir),
                        ["txn_id", "district", "industry", "amount"])
    # One row per known industry.
    return valid.join(F.broadcast(loadings), "industry").select(
        "txn_id", "district", "industry", "amount", "loadings")


def card_spend_level_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant, district, industry and card kind of every valid record as one sparse 0/1 vector.

    ``slots`` lists the positions that are 1; the level that each position stands for is written as a table.
    """
    fields = ["merchant_id", "district", "industry", "card_kind"]
    valid = cut_lineage(valid_spend(load_classified(spark, base_dir), ["txn_id", "amount", *fields]))
    fitted = fit_level_slots(valid, fields)
    fitted.levels.write.mode("overwrite").parquet(f"{_run_dir(spark, base_dir, 'card_spend_level_slots')}/levels")
    return fitted.encode(valid).select("txn_id", "amount", "slots")


def industry_top_loadings(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """Per chosen factor, the ``n`` industries with the largest absolute loadings."""
    sf = spend_factors(spark, base_dir)
    v = sf.model.components[:, :sf.k]
    inds = sf.matrix.industries
    strength = np.sqrt((v ** 2).sum(axis=1))
    rows = []
    for f in range(sf.k):
        order = sorted(range(len(inds)), key=lambda j: (-abs(v[j, f]), inds[j]))
        for r, j in enumerate(order[:n], start=1):
            rows.append((f + 1, r, inds[j], float(v[j, f]), "+" if v[j, f] >= 0 else "-",
                         float(strength[j])))
    return _small_frame(spark, rows, "factor int, rank int, industry string, loading double, "
                                     "sign string, strength double")


def industry_spend_share(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = valid_spend(load_classified(spark, base_dir),
                        ["txn_id", "district", "industry", "amount"])
    totals = valid.groupBy("industry").agg(F.sum("amount").alias("total_amount"))
    out = ranked_shares(totals, "industry", "total_amount", VARIANCE_TARGET)
    return out.select("industry", "total_amount", F.col("rank").cast("int"),
                      "share", "cum_share", "within_cutoff")


# ---------------------------------------------------------------- SQL statements of results

_VALID_SQL = """
WITH c AS (
  SELECT s.*, d.district_name AS canon_district, lower(trim(s.industry)) AS ind
  FROM card_spend s LEFT JOIN districts d ON lower(trim(s.district)) = lower(d.district_name)
)
SELECT DISTINCT txn_id, txn_ts, loaded_at, canon_district AS district, ind AS industry,
       merchant_id, card_kind, amount, n_uses
FROM c
WHERE canon_district IS NOT NULL AND amount IS NOT NULL AND ind IN (
  'dining', 'fuel', 'education', 'beauty', 'apparel', 'auto', 'groceries', 'retail',
  'medical', 'ecommerce', 'home_services', 'appliances_furniture', 'sports_leisure',
  'travel_transport')
"""

CLEAN_SPEND_SQL = _VALID_SQL

QUARANTINE_COUNTS_SQL = """
WITH c AS (
  SELECT s.*, d.district_name AS canon_district, lower(trim(s.industry)) AS ind
  FROM card_spend s LEFT JOIN districts d ON lower(trim(s.district)) = lower(d.district_name)
), r AS (
  SELECT txn_id, CASE
    WHEN district IS NULL THEN 'null_district'
    WHEN canon_district IS NULL THEN 'unknown_district'
    WHEN industry IS NULL THEN 'null_industry'
    WHEN ind NOT IN ('dining', 'fuel', 'education', 'beauty', 'apparel', 'auto',
      'groceries', 'retail', 'medical', 'ecommerce', 'home_services',
      'appliances_furniture', 'sports_leisure', 'travel_transport') THEN 'unknown_industry'
    WHEN amount IS NULL THEN 'null_amount' END AS reason
  FROM c
)
SELECT reason, count(*) AS n_rows, count(DISTINCT txn_id) AS n_distinct_txn
FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

CATEGORY_FREQUENCIES_SQL = """
WITH s AS (
  SELECT 'district' AS field, district AS category FROM card_spend
  UNION ALL SELECT 'industry', industry FROM card_spend
  UNION ALL SELECT 'card_kind', card_kind FROM card_spend
), c AS (SELECT field, category, count(*) AS cnt FROM s GROUP BY field, category)
SELECT field, category, cnt AS count,
       round_even(cnt * 100.0 / (SELECT count(*) FROM card_spend), 2) AS rate_pct
FROM c
"""

CATEGORY_EXTREMES_SQL = """
WITH s AS (
  SELECT 'district' AS field, district AS category FROM card_spend
  UNION ALL SELECT 'industry', industry FROM card_spend
  UNION ALL SELECT 'card_kind', card_kind FROM card_spend
), c AS (
  SELECT field, category, count(*) AS cnt,
         round_even(count(*) * 100.0 / (SELECT count(*) FROM card_spend), 2) AS pct
  FROM s GROUP BY field, category
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY field ORDER BY cnt DESC, category ASC NULLS FIRST) AS rm,
            row_number() OVER (PARTITION BY field ORDER BY cnt ASC, category ASC NULLS FIRST) AS rl
  FROM c
)
SELECT m.field, m.category AS most_category, m.pct AS most_pct,
       l.category AS least_category, l.pct AS least_pct
FROM ranked m JOIN ranked l ON m.field = l.field AND m.rm = 1 AND l.rl = 1
"""

PIVOT_SQL = f"""
WITH v AS ({_VALID_SQL}),
t AS (SELECT district, industry, sum(amount) AS total FROM v GROUP BY district, industry),
d AS (SELECT DISTINCT district FROM t), i AS (SELECT DISTINCT industry FROM t)
SELECT d.district, i.industry, coalesce(t.total, 0.0) AS total_amount
FROM d CROSS JOIN i LEFT JOIN t ON t.district = d.district AND t.industry = i.industry
"""

SCALED_MATRIX_SQL = f"""
WITH p AS ({PIVOT_SQL}),
l AS (SELECT *, CASE WHEN total_amount > -1 THEN ln(1 + total_amount) END AS log_value FROM p),
s AS (SELECT industry, avg(log_value) AS m, stddev_pop(log_value) AS sd FROM l GROUP BY industry)
SELECT l.district, l.industry, l.total_amount, l.log_value,
       CASE WHEN s.sd = 0 THEN 0.0 ELSE (l.log_value - s.m) / s.sd END AS z
FROM l JOIN s USING (industry)
"""

INDUSTRY_SHARE_SQL = f"""
WITH v AS ({_VALID_SQL}),
t AS (SELECT industry, sum(amount) AS total_amount FROM v GROUP BY industry),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_amount DESC, industry) AS INTEGER) AS rank,
             total_amount / sum(total_amount) OVER () AS share FROM t),
c AS (SELECT *, sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share FROM r)
SELECT industry, total_amount, rank, share, cum_share,
       coalesce(rank <= (SELECT min(rank) FROM c WHERE cum_share >= 0.9), false) AS within_cutoff
FROM c
"""
