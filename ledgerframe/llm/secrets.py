"""Secret scanning with a random forest that removes false positives.

Candidates are long runs of key characters that hold a digit. A forest, trained on
labelled findings or on the evident ones among the texts themselves, tells credentials from commit ids, checksums and the like by

* the candidate's length and how often its characters change class,
* dictionary coverage: the share of its characters inside words of the corpus,
* the path or source the text comes from, and
* the words in front of it and behind it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.columns import words
from ledgerframe.session import cut_lineage

CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"

#: The next candidate of a word that holds a digit, and what stands between it and the last one.
NEXT_CANDIDATE = r"(?s)\G(.*?)((?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])" + CANDIDATE + ")"

#: Characters of a neighbouring word that count as near.
NEAR_CHARS = 200

#: Words near a candidate that speak for a credential, and for something else.
CREDENTIAL_WORDS = r"(?i)passw|pwd|secret|token|credential|api.?key|access.?key|auth"
OTHER_WORDS = r"(?i)sha\d|md5|commit|checksum|digest|revision|uuid|build|etag"
TEST_PATHS = r"(?i)test|example|sample|fixture|mock|docs?/"

#: Findings used for training at most; a finding's hash decides which.
TRAINING_ROWS = 50_000

FEATURES = [
    "length", "changes", "digits", "capitals", "hex_only", "coverage",
    "test_path", "credential_before", "credential_far", "other_before", "other_far", "assigned",
]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate: ``id``, ``path``, ``at`` (its word's position), ``candidate`` and its surroundings.

    A word can hold many candidates, as in JSON without spaces, rows of CSV and URLs.
    """
    side = lambda k: F.right if k < 0 else F.left
    near = lambda k: F.coalesce(side(k)(F.get("w", F.col("at") + k), F.lit(NEAR_CHARS)), F.lit(""))
    found = lambda group: F.regexp_extract_all("word", F.lit(NEXT_CANDIDATE), F.lit(group))
    return (
        docs.where(F.col(text_col).rlike(CANDIDATE))
        .select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), words(F.col(text_col)).alias("w"))
        .select("id", "path", "w", F.posexplode("w").alias("at", "word"))
        .where((F.length("word") >= 16) & F.col("word").rlike("[0-9]"))
        .select(
            "id", "path", "at",
            F.arrays_zip(found(1).alias("joined"), found(2).alias("candidate")).alias("found"),
            F.concat_ws(" ", near(-2), near(-1)).alias("before"),
            F.concat_ws(" ", near(-4), near(-3), near(1), near(2)).alias("around"),
        )
        .select("id", "path", "at", F.inline("found").alias("joined", "candidate"), "before", "around")
    )


def dictionary(docs: DataFrame, text_col: str = "text", least: int = 20) -> DataFrame:
    """Lower-case words of three to twelve letters that occur at least ``least`` times."""
    return (
        docs.select(F.explode(words(F.col(text_col))).alias("word"))
        .where(F.length("word").between(3, 13))
        .groupBy("word")
        .count()
        .where(F.col("word").rlike(r"^[A-Za-z]{3,12}[.,;:]?$"))
        .groupBy(F.lower(F.rtrim("word", F.lit(".,;:"))).alias("word"))
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= least)
        .select("word")
    )


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def describe(candidates: DataFrame, known_words: DataFrame) -> DataFrame:
    """``candidates`` with the columns of FEATURES."""
    letters = F.filter(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,12}"), F.lit(0)), lambda x: x != "")
    runs = candidates.select("candidate").distinct().select("candidate", F.explode(letters).alias("word"))
    covered = runs.join(known_words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    seen = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")
    return candidates.join(covered, "candidate", "left").withColumns(
        {
            "length": F.length("candidate").cast("double"),
            "changes": _share("[0-9]+|[a-z]+|[A-Z]+"),
            "digits": _share("[0-9]"),
            "capitals": _share("[A-Z]"),
            "hex_only": seen("candidate", "^([0-9a-f]+|[0-9A-F]+)$"),
            "coverage": F.coalesce(F.col("covered") / F.length("candidate"), F.lit(0.0)),
            "test_path": seen("path", TEST_PATHS),
            "credential_before": F.greatest(seen("joined", CREDENTIAL_WORDS), seen("before", CREDENTIAL_WORDS)),
            "credential_far": seen("around", CREDENTIAL_WORDS),
            "other_before": F.greatest(seen("joined", OTHER_WORDS), seen("before", OTHER_WORDS)),
            "other_far": seen("around", OTHER_WORDS),
            "assigned": F.greatest(seen("joined", "[=:]"), seen("before", "[=:]$")),
        }
    )


def _vectors(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described)


def train_forest(labelled: DataFrame, trees: int = 40, depth: int = 8, seed: int = 7) -> RandomForestClassificationModel:
    """Fit the forest on described candidates with a ``label`` of 1 for real secrets.

    At most TRAINING_ROWS findings are used, those with the smallest hashes.
    """
    rows = labelled.select(*FEATURES, F.col("label").cast("double").alias("label"), F.xxhash64("id", "at", "candidate").alias("h"))
    rows = cut_lineage(rows.orderBy("h", "label").limit(TRAINING_ROWS).drop("h"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(_vectors(rows))


def evident_findings(candidates: DataFrame) -> DataFrame:
    """The candidates whose nature is plain from how they are written, with their ``label``.

    A value with letters that is assigned to a credential's name is a secret (1), except
    in tests and examples. A plain number isn't one (0), nor is what stands after the
    name of a checksum or version. All others, keys without a name among them, are left
    for the forest to judge.
    """
    lead = F.concat_ws(" ", "before", "joined")
    named = lead.rlike(rf"({CREDENTIAL_WORDS})\w*\W{{0,3}}[=:]\W{{0,3}}$") & F.col("candidate").rlike("[A-Za-z]")
    other = F.col("candidate").rlike("^[0-9]+$") | lead.rlike(rf"({OTHER_WORDS})\w*\W{{0,3}}$")
    tested = F.coalesce(F.col("path").rlike(TEST_PATHS), F.lit(False))
    return candidates.withColumn("label", F.when(other & ~named, 0).when(named & ~tested, 1)).where("label IS NOT NULL")


def scan(
    docs: DataFrame,
    findings: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Every candidate of ``docs`` with the forest's ``score`` and verdict ``is_secret``.

    ``findings`` are labelled texts: the columns of ``docs`` and ``label``, which holds
    for the candidates inside. Without them the forest learns from the ``evident_findings``
    of ``docs``. Returns the id, ``at`` (position of the word that holds the candidate),
    ``candidate``, ``score`` and ``is_secret``.

    * NULL and empty texts have no candidates; a NULL path is no test path.
    * Repeated rows and NULL ids give their candidates as often as they occur.
    * Findings of one label only give all candidates that label. Without any finding
      ``score`` is NULL and every candidate counts as a secret.
    * An empty table gives an empty result; other columns are ignored.
    """
    known = cut_lineage(dictionary(docs, text_col))
    candidates = cut_lineage(find_candidates(docs, id_col, text_col, path_col))
    if findings is None:
        labelled = evident_findings(candidates)
    else:
        labelled = find_candidates(findings.withColumn("id", F.struct(id_col, "label")), "id", text_col, path_col)
        labelled = labelled.withColumn("label", F.col("id")["label"])
    labelled = cut_lineage(labelled)
    labels = [r.label for r in labelled.select("label").where("label IS NOT NULL").distinct().collect()]
    if len(labels) > 1:
        model = train_forest(describe(labelled, known).where("label IS NOT NULL"))
        scored = model.transform(_vectors(describe(candidates, known)))
        score = F.get(vector_to_array("probability"), F.lit(1))
    else:
        scored, score = candidates, F.lit(labels[0] if labels else None).cast("double")
    return scored.select(
        F.col("id").alias(id_col), "at", "candidate", score.alias("score"), F.coalesce(score >= threshold, F.lit(True)).alias("is_secret")
    )
