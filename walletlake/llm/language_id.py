"""Language of texts from several kinds of evidence, fused by Bayes' rule.

The evidence is how likely the text is under each language's character model,
the language that its markup or record declares, and a prior for its host.
Hosts with few texts lean on their address suffix (``.de``), and suffixes with
few texts on the whole corpus.  All counts come from grouped aggregations over
all rows; how far a declaration can be trusted is counted too.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.batches import per_task, texts
from walletlake.llm.language_models import learn_languages, letter_trigrams
from walletlake.session import new_run_folder

UNKNOWN = "und"
MIN_TEXTS = 30  # that declare a language, for it to have a model
MISFIT = 2.5  # how much less likely a trigram is on average than in its language's own texts if the text is in another
TEXT_WEIGHT = 0.3  # neighbouring trigrams overlap, so their evidence counts less than one each
PRIOR_STRENGTH = 10.0  # rows that the next wider level of the prior counts for
CLEAR_LETTERS = 40  # letters a text needs to count for priors and for the trust in declarations


def identify_language(rows: DataFrame, read=None) -> DataFrame:
    """``key``, ``language``, ``confidence`` and ``text_language`` for each row.

    ``rows`` has ``key`` (long), ``text``, ``declared`` (a language code or NULL),
    ``host`` and ``suffix``.  Languages are those that MIN_TEXTS rows declare.  A text
    that declares a rarer one, or is in none of them by its letters, keeps what it
    declares, or else is ``und``, with confidence 0.  A text without letters is
    always ``und``.  NULL hosts and suffixes each count as one
    more value.  Repeated rows stay.  ``read`` turns a stored text (say HTML)
    into plain text.
    """
    spark = rows.sparkSession
    code = F.lower(F.regexp_extract(F.coalesce("declared", F.lit("")), "^[ ]*([A-Za-z]{2,3})(?![A-Za-z])", 1))
    rows = rows.select(F.col("key").cast("long").alias("key"), "text", code.alias("label"),
                       F.coalesce("host", F.lit("")).alias("host"), F.coalesce("suffix", F.lit("")).alias("suffix"))
    # Codes have two or three letters, so there are less than 20,000 of them.
    declared = {row.label: row["count"] for row in rows.where("label <> ''").groupBy("label").count().collect()}
    languages = sorted(label for label, n in declared.items() if n >= MIN_TEXTS)
    model = spark.sparkContext.broadcast(learn_languages(rows, languages, read) if languages else None)

    def prepare():
        models = model.value

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            letters, evidence, fits = [], [], []
            for text in texts(batch, "text"):
                codes, n = letter_trigrams(read(text) if read else text)
                found = models.evidence(codes) if models else np.zeros(0)
                letters.append(n)
                evidence.append(found * TEXT_WEIGHT)
                best = found.argmax() if models else 0
                fits.append(bool(models and found[best] >= len(codes) * (models.typical[best] - MISFIT)))
            names = ["key", "label", "host", "suffix"]
            return pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array(letters, pa.int64()), pa.array(evidence, pa.list_(pa.float64())),
                 pa.array(fits, pa.bool_())], [*names, "letters", "evidence", "fits"])
        return step

    folder = new_run_folder(spark, "language-evidence")
    schema = "key long, label string, host string, suffix string, letters long, evidence array<double>, fits boolean"
    rows.mapInArrow(per_task(prepare), schema).write.parquet(folder)
    best = F.array_position("evidence", F.array_max("evidence")).cast("int")
    judged = spark.read.schema(schema).parquet(folder).withColumn("text_language", best)
    known = F.col("letters") > 0
    stated = F.when(known & (F.col("label") != ""), F.col("label")).otherwise(UNKNOWN)
    if not languages:
        return judged.select("key", stated.alias("language"), F.lit(0.0).alias("confidence"), F.lit(UNKNOWN).alias("text_language"))
    clear = judged.where(F.col("fits") & (F.col("letters") >= CLEAR_LETTERS))

    def constant(value, kind: str):
        return F.from_json(F.lit(json.dumps(value)), kind)

    def log_shares(level: list[str], wider: str) -> DataFrame:
        """Logarithms of the languages' smoothed shares, given those of the next wider level."""
        counts = clear.groupBy("suffix", *level, "text_language").agg(F.count("*").alias("n")).groupBy("suffix", *level).agg(
            F.map_from_entries(F.collect_list(F.struct("text_language", "n"))).alias("counts"), F.sum("n").alias("total"))
        counts = counts.join(suffixes, "suffix") if level else counts.withColumn(wider, constant(everywhere, "array<double>"))
        return counts.select("suffix", *level, F.transform(wider, lambda share, i: F.log(
            (F.coalesce(F.try_element_at("counts", i + 1), F.lit(0)) + PRIOR_STRENGTH * F.exp(share))
            / (F.col("total") + PRIOR_STRENGTH))).alias("prior" if level else "suffix_prior"))

    # How often texts of each language declare each language, another one, or none.
    labels = [*languages, "", UNKNOWN]
    place = {label: i for i, label in enumerate(labels)}
    table = np.ones((len(labels), len(languages)))
    for row in clear.groupBy("label", "text_language").count().collect():
        table[place.get(row.label, len(labels) - 1), row.text_language - 1] += row["count"]
    shares = table.sum(axis=0) - len(labels) + PRIOR_STRENGTH / len(languages)
    everywhere = np.log(shares / shares.sum()).tolist()
    said = constant(dict(zip(labels, np.log(table / table.sum(axis=0)).tolist())), "map<string,array<double>>")
    # One prior per suffix and one per host: each level is smoothed by the one before.
    suffixes = log_shares([], "wider")
    hosts = log_shares(["host"], "suffix_prior")
    belief = F.zip_with(F.zip_with("evidence", F.coalesce(F.try_element_at(said, "label"), said[UNKNOWN]), lambda a, b: a + b),
                        F.coalesce("prior", constant(everywhere, "array<double>")), lambda a, b: a + b)
    named = constant(languages, "array<string>")
    judgeable = known & F.col("fits") & ((F.col("label") == "") | F.array_contains(named, F.col("label")))
    return judged.join(hosts, ["host", "suffix"], "left").withColumn("belief", belief).withColumn(
        "top", F.array_max("belief")).select(
        "key",
        F.when(judgeable, named[F.array_position("belief", F.col("top")).cast("int") - 1]).otherwise(stated).alias("language"),
        F.when(judgeable, 1 / F.aggregate("belief", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))).otherwise(
            0.0).alias("confidence"),
        F.when(known & F.col("fits"), named[F.col("text_language") - 1]).otherwise(UNKNOWN).alias("text_language"))
