"""Language of web pages, from all the evidence a page carries.

Four witnesses are combined by Bayes' rule: the likelihood of the visible text,
the language that the markup declares, the suffix of the address, and a prior
from other pages of the same host.  How far to trust declarations, suffixes and
hosts is counted over all pages, weighted by what the text alone suggests.
Host priors are smoothed towards their domain's, and those towards all pages'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.arrow import pieces, text_bytes
from ledgerlens.llm.kneser_ney import gram_counts
from ledgerlens.llm.letters import SYMBOLS, grams
from ledgerlens.session import ensure_checkpoint_dir

ORDER = 3
BATCH_BYTES = 4 << 20
#: Pages' worth of belief that a host shares its domain's habits, and a domain all pages'.
STRENGTH = 5.0
#: Comments, scripts and styles, which reach the end of the page if nothing closes them, and tags.
#: No part scans the same text twice, however many are left open.
HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)|<[^<>]*>"


def letter_models(samples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``samples`` (``lang``, ``text``) and the log chance of each letter given two before it."""
    table = gram_counts(samples.dropna(subset=["lang", "text"]), ORDER).toPandas()
    langs = sorted(table["lang"].unique())
    counts = np.full((len(langs), SYMBOLS ** ORDER), 0.05)
    counts[table["lang"].map({x: i for i, x in enumerate(langs)}).to_numpy(int), table["gram"].to_numpy(int)] += table["n"]
    by_context = counts.reshape(len(langs), SYMBOLS ** (ORDER - 1), SYMBOLS)
    return langs, np.log(by_context / by_context.sum(axis=2, keepdims=True)).reshape(counts.shape)


def text_evidence(pages: DataFrame, models: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``text_log``, its log likelihood in each language."""
    shared = pages.sparkSession.sparkContext.broadcast(models.astype(np.float32))
    schema = T.StructType([*[f for f in pages.schema.fields if f.name != "text"],
                           T.StructField("text_log", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BATCH_BYTES):
            code, doc = grams(*text_bytes(batch["text"]), ORDER)
            # neighbouring letters share two of three: count a third of their evidence
            logs = np.stack([np.bincount(doc, m[code], batch.num_rows) for m in shared.value], axis=1) / ORDER
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * logs.shape[1]
            keep = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in keep], pa.ListArray.from_arrays(pa.array(ends), pa.array(logs.ravel()))],
                [*keep, "text_log"])
    return pages.mapInArrow(run, schema)


def chances(logs: Column) -> Column:
    """Probabilities from log weights."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, y: a + y))


def _sums(n: int) -> list[Column]:
    return [F.sum(F.get("belief", F.lit(i))) for i in range(n)]


def identify_languages(pages: DataFrame, samples: DataFrame, key: str = "page_id", url: str = "url",
                       html: str = "html") -> DataFrame:
    """``key``, ``host``, ``declared``, ``lang`` and ``probability`` of each page.

    ``samples`` (``lang``, ``text``) teaches what each language looks like; a
    page gets one of its languages.  Missing addresses share one host; a page
    without text is judged by the other evidence.  Without samples, ``lang``
    and ``probability`` are null.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    body = F.coalesce(F.col(html), F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1))
    page = pages.select(
        F.col(key).alias("key"), host.alias("host"),
        F.lower(F.regexp_extract(body, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)).alias("declared"),
        F.regexp_replace(body, HIDDEN, " ").alias("text"))
    page = page.withColumns({"suffix": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2)})
    langs, models = letter_models(samples)
    n = len(langs)
    if not n:
        return page.select(F.col("key").alias(key), "host", "declared", F.lit(None).cast("string").alias("lang"),
                           F.lit(None).cast("double").alias("probability"))
    page = text_evidence(page, models).withColumn("belief", chances(F.col("text_log"))).checkpoint()

    overall = F.broadcast(page.agg(F.array(*_sums(n)).alias("overall"), F.count("*").alias("pages")))

    def habits(column: str) -> DataFrame:
        """Log chance of each value of ``column`` in each language, up to a constant."""
        # half a page more for each value keeps unseen pairs possible
        return page.groupBy(column).agg(F.array(*_sums(n)).alias("seen")).join(overall).select(
            column, F.zip_with("seen", "overall", lambda s, o: F.log((s + 0.5) / (o + 1))).alias(f"{column}_log"))

    domains = page.groupBy("domain").agg(F.array(*_sums(n)).alias("domain_sum"), F.count("*").alias("domain_n"))
    hosts = page.groupBy("host").agg(F.array(*_sums(n)).alias("host_sum"), F.count("*").alias("host_n"))
    joined = (page.join(habits("declared"), "declared").join(habits("suffix"), "suffix").join(domains, "domain")
              .join(hosts, "host").join(overall))

    def less_own(total: str) -> Column:
        """Other pages' belief: a page is no evidence for itself."""
        return F.zip_with(total, "belief", lambda t, b: F.greatest(t - b, F.lit(0.0)))

    def towards(total: Column, size: Column, wider: Column) -> Column:
        return F.zip_with(total, wider, lambda t, w: (t + STRENGTH * w) / (size + STRENGTH))
    joined = joined.withColumn("wide", F.transform("overall", lambda o: (o + 0.5) / (F.col("pages") + n * 0.5)))
    joined = joined.withColumn("wide", towards(less_own("domain_sum"), F.col("domain_n") - 1, F.col("wide")))
    joined = joined.withColumn("prior", towards(less_own("host_sum"), F.col("host_n") - 1, F.col("wide")))
    fused = F.transform("text_log", lambda t, i: t + F.get("declared_log", i) + F.get("suffix_log", i)
                        + F.log(F.get("prior", i)))
    judged = joined.withColumn("fused", fused).withColumn("belief", chances(F.col("fused")))
    best = F.array_max("belief")
    return judged.select(
        F.col("key").alias(key), "host", "declared",
        F.get(F.array(*map(F.lit, langs)), (F.array_position("belief", best) - 1).cast("int")).alias("lang"),
        best.alias("probability"))
