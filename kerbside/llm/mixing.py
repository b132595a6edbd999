"""Mix sources to target weights with Poisson resampling, using only built-in DataFrame functions."""

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnLike, as_column
from kerbside.operators.keyed import broadcast_if_small, skew_safe_join
from kerbside.session import stage_table

TEMPERATURE = 2.0
# Beyond this many standard deviations, the tail probability is below the uniform sample's resolution of 2^-53.
TAIL_STDDEVS = 9
TAIL_MARGIN = 30
COPIES_PER_ROW = 64


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    size: ColumnLike | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share of the output, then shuffle the documents.

    A source's sampling rate is its target size divided by its current size; see :func:`compute_sampling_rates`.
    Each document's copy count is Poisson-distributed with that mean, drawn by inverse transform sampling from a
    hash of the seed, ``doc_id`` and text. The result and its order are therefore independent of partitioning and
    retries, and increasing a rate only adds copies. Copies of a document are spread across the whole output.

    The result has exactly the columns of ``docs``. A null source is treated as a regular source. Rows with a null
    id or text are included, and rows with the same id and text get the same count. Empty input gives empty output.
    """
    rates_df = stage_table(
        compute_sampling_rates(docs, weights, temperature, epochs, size).filter(
            F.col("rate") > 0
        )
    )
    cdf_df = broadcast_if_small(
        stage_table(_build_count_cdfs(rates_df)), extra_bytes=8 * F.size("cumulative")
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    hashed_df = docs.select(
        F.struct("*").alias("doc"),
        F.col("source").cast("string").alias("source"),
        doc_hash.alias("draw"),
    )

    uniform_sample = F.shiftrightunsigned("draw", 11) / float(2**53)
    num_copies = F.col("least") + F.size(
        F.filter("cumulative", lambda probability: probability <= uniform_sample)
    )
    counts_df = skew_safe_join(hashed_df, cdf_df, ["source"], "inner").select(
        "doc", "draw", num_copies.alias("count")
    )
    batch_starts = F.when(
        F.col("count") > 0, F.sequence(F.lit(1), "count", F.lit(COPIES_PER_ROW))
    )
    batches_df = counts_df.withColumn("first", F.explode(batch_starts))
    if not rates_df.filter(F.col("rate") > COPIES_PER_ROW).isEmpty():
        # Avoid skew: a small, heavily weighted source would otherwise be exploded in the few tasks that read it.
        batches_df = batches_df.repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "draw",
            "first",
        )
    batch_end = F.least(F.col("first") + COPIES_PER_ROW - 1, "count")
    copies_df = batches_df.select(
        "doc", "draw", F.explode(F.sequence("first", batch_end)).alias("copy")
    )
    return (
        copies_df.select("doc", F.xxhash64("draw", "copy").alias("place"))
        .orderBy("place")
        .select("doc.*")
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    size: ColumnLike | None = None,
) -> DataFrame:
    """Compute the ``size``, target output ``share`` and sampling ``rate`` of each ``source``.

    A source's size is the sum of the ``size`` column, which defaults to the character count; null and negative
    values count as 0. The target output size is ``epochs`` times the input size. Shares are proportional to
    ``weights``, and unlisted sources get 0. Without weights, they are proportional to ``size ** (1 / temperature)``,
    which upsamples small sources. A source of size 0 gets no share, and its weight is redistributed to the others.
    """
    if not (
        temperature > 0
        and all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, and the temperature positive"
        )
    doc_size = F.greatest(
        (F.length("text") if size is None else as_column(size)).cast("bigint"), F.lit(0)
    )
    doc_sizes_df = docs.select(
        F.col("source").cast("string").alias("source"), doc_size.alias("size")
    )
    source_sizes_df = stage_table(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("size"))
    )

    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _source_weight(F.col("source"), weights)
    )
    weighted_df = source_sizes_df.withColumn(
        "weight", F.when(F.col("size") > 0, weight).otherwise(0.0)
    )
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(share * float(epochs * (total_size or 0)), "size"), F.lit(0.0)
    )
    return weighted_df.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def _source_weight(source: Column, weights: Mapping[str | None, float]) -> Column:
    entries = [
        (F.lit(name), F.lit(float(weight)))
        for name, weight in weights.items()
        if name is not None
    ]
    weight_map = F.create_map(*chain.from_iterable(entries)).cast("map<string, double>")
    weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
        F.try_element_at(weight_map, source)
    )
    return F.coalesce(weight, F.lit(0.0))


def _build_count_cdfs(rates_df: DataFrame) -> DataFrame:
    """Build a truncated Poisson CDF per source, as ``cumulative`` probabilities starting at the count ``least``.

    Probabilities are computed in log space from the ratio of consecutive terms, because exp(-rate) underflows at
    large rates. Each source has about 18 * sqrt(rate) entries.
    """
    half_width = TAIL_STDDEVS * F.sqrt("rate") + TAIL_MARGIN
    counts = F.sequence(
        F.greatest(F.floor(F.col("rate") - half_width), F.lit(0)),
        F.ceil(F.col("rate") + half_width),
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    return (
        rates_df.withColumn("count", F.explode(counts))
        .withColumn(
            "log_mass",
            F.sum(F.log(F.col("rate") / F.greatest("count", F.lit(1)))).over(
                cumulative_window
            ),
        )
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "probability",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.min("count").alias("least"),
            F.sort_array(F.collect_list("probability")).alias("cumulative"),
        )
    )
