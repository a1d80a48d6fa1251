"""Learned fills for missing values, trained and applied as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ANY_WHITESPACE, name_key
from .joins import join_dimension


def _mode(df: DataFrame, key: str, label: str, out: str) -> DataFrame:
    """Most frequent label per key (ties: the smaller label).  Counting is a
    partial aggregation, so a frequent key is folded map-side."""
    counts = df.groupBy(key, label).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(F.min_by(label, F.struct(-F.col("_n"), F.col(label))).alias(out))


def _hsn(col):
    code = F.regexp_replace(col, ANY_WHITESPACE, "")
    return F.when(F.length(code) > 0, code)


def train_rate_model(lines: DataFrame) -> dict[str, DataFrame]:
    """Tax-rate model from lines with a known rate: the usual rate of each
    product name, of each tariff code, and overall."""
    known = lines.where(F.col("GST").isNotNull()).select(
        "ITNAME", _hsn(F.col("HSNCODE")).alias("_hsn"), "GST")
    return {
        "by_name": _mode(known.where(F.col("ITNAME").isNotNull()), "ITNAME", "GST", "_by_name"),
        "by_code": _mode(known.where(F.col("_hsn").isNotNull()), "_hsn", "GST", "_by_code"),
        "overall": _mode(known.withColumn("_all", F.lit(1)), "_all", "GST", "_overall"),
    }


def predict_rates(model: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """``line_id, predicted_gst``: the product's usual rate, else the tariff
    code's, else the overall one."""
    x = lines.select("line_id", "ITNAME", _hsn(F.col("HSNCODE")).alias("_hsn"))
    x = join_dimension(x, model["by_name"], ["ITNAME"], "left")
    x = join_dimension(x, model["by_code"], ["_hsn"], "left")
    overall = model["overall"].select("_overall")
    x = x.withColumn("_overall", overall.scalar())
    return x.select("line_id", F.coalesce("_by_name", "_by_code", "_overall").alias("predicted_gst"))


def _tokens(col):
    return F.array_distinct(F.split(name_key(col), " "))


def train_company_model(named: DataFrame) -> dict[str, DataFrame]:
    """Company model from ``ITNAME, COMPANY`` training pairs.

    Two parts: the company of each loose name key (lower case, whitespace
    folded), and, per word of the name, how often each company uses it,
    weighted by how rare the word is across training names."""
    names = named.select("ITNAME", "COMPANY").distinct()
    total = names.count()
    by_key = _mode(names.withColumn("_key", name_key(F.col("ITNAME"))), "_key", "COMPANY", "_c")
    by_key = by_key.select("_key", F.col("_c").alias("_key_company"))
    words = names.select("COMPANY", F.explode(_tokens(F.col("ITNAME"))).alias("_w"))
    per_word = words.groupBy("_w").agg(F.count(F.lit(1)).alias("_df"))
    votes = (words.groupBy("_w", "COMPANY").agg(F.count(F.lit(1)).alias("_wc"))
             .join(per_word, "_w")
             .select("_w", "COMPANY",
                     (F.col("_wc") / F.col("_df") * F.log(F.lit(float(total) + 1.0) / F.col("_df"))).alias("_s")))
    fallback = _mode(names.withColumn("_all", F.lit(1)), "_all", "COMPANY", "_fallback")
    return {"by_key": by_key, "votes": votes, "fallback": fallback}


def predict_companies(model: dict[str, DataFrame], names: DataFrame) -> DataFrame:
    """``ITNAME, predicted_company, confidence`` for distinct names."""
    q = names.select("ITNAME").distinct().withColumn("_key", name_key(F.col("ITNAME")))
    q = q.join(model["by_key"], "_key", "left")
    words = q.select("ITNAME", F.explode(_tokens(F.col("ITNAME"))).alias("_w"))
    scored = words.join(model["votes"], "_w").groupBy("ITNAME", "COMPANY").agg(F.sum("_s").alias("_s"))
    best = scored.groupBy("ITNAME").agg(
        F.max(F.struct(F.col("_s"), F.col("COMPANY"))).alias("_b"), F.sum("_s").alias("_t"))
    q = q.join(best, "ITNAME", "left")
    fallback = model["fallback"].select("_fallback").scalar()
    company = F.coalesce(F.col("_key_company"), F.col("_b.COMPANY"), fallback)
    confidence = (F.when(F.col("_key_company").isNotNull(), F.lit(1.0))
                  .when(F.col("_b").isNotNull(), F.try_divide(F.col("_b._s"), F.col("_t")))
                  .otherwise(F.lit(0.0)))
    return q.select("ITNAME", company.alias("predicted_company"),
                    F.least(F.greatest(confidence, F.lit(0.0)), F.lit(1.0)).alias("confidence"))
