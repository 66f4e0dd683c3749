"""Finds secrets in texts and sorts out false alarms with a random forest.

Candidates are all values that are quoted or assigned after a word such as "password", whatever
their length and signs, and elsewhere any run of at least ``MIN_LENGTH`` letters, digits and the
signs of usual encodings that holds a digit or begins like a known kind of key.  Its length,
the make-up of its characters, the changes between letters and digits, the part of it that
dictionary words cover, the path of its document and the words next to it are the features; a
random forest trained on labelled findings scores them.  Everything runs as DataFrame
expressions and Spark's own forest.

Training uses at most ``TRAINING_ROWS`` labelled findings, those with the smallest hash.

Defined results: null and empty texts have no findings; a secret that occurs twice in a text is
found twice, in order; repeated rows give repeated findings; a null path has no words; an empty
table gives an empty result.  Without labelled findings every candidate is reported, unscored.  Labelled
findings of one kind only are an error, as nothing can be learned from them.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 12
TRAINING_ROWS = 20_000
NEAR_BEFORE, NEAR_AFTER = 48, 24
#: Dictionary words and word parts of names, versions and placeholders.
DICTIONARY = (
    "access account action address admin application array backup build cache change class client cloud commit config "
    "content count create data date default demo design detail device document dummy example export feature file final "
    "first folder group header host image import index input item item key label last latest level light line link list "
    "local login main manager master message method model module month name network node note number object option order "
    "output package page parent part password path photo point private product profile project public query record release "
    "report request response result sample scan screen script section server service session site size source start state "
    "status step storage string summary system table target task template test text ticket time title token total type "
    "update upload user value version view week window year"
).split()
#: Words beside a value that speak for a harmless identifier.
_HARMLESS_WORDS = "commit|revision|sha-?\\d*|md5|checksum|digest|etag|uuid|guid|order|invoice|isbn|phone|card|build|version"
_PLACEHOLDER_WORDS = "example|sample|dummy|placeholder|changeme|your|fake|redacted|xxx"
_TEST_PATHS = "test|spec|fixture|example|sample|mock|docs?/"
#: Words beside a value that speak for a secret.
_SECRET_WORDS = "pass(?:word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|auth|bearer|credential|private"
_KEY_PREFIXES = "AKIA|ASIA|gh[pousr]_|sk[-_]|xox[abp]-|eyJ|AIza"

_RUN = "A-Za-z0-9+/_\\-"
_QUOTE = "[\"'`]"
#: A name that holds a secret word, to its end; it may be quoted or an index itself.
_NAME = f"(?i:{_SECRET_WORDS})[\\w.\\-]*+{_QUOTE}?\\]?"
#: What stands before a quoted and before a bare value.
_BEFORE_QUOTED = f"{_NAME}[^\"'`\\n]{{0,16}}(?<!\\w\\w){_QUOTE}"
_BEFORE_BARE = f"{_NAME}\\s*+[:=>]{{1,3}}\\s*+(?:(?i:bearer|basic|token)\\s++)?(?=[^\\s\"'`])"
_QUOTED = "(?:(?<=\").+?(?=(?<!\\\\)\")|(?<=').+?(?=(?<!\\\\)')|(?<=`).+?(?=(?<!\\\\)`))"
#: A bare value runs to the next space, quote or end tag; brackets and marks that close what is around it come off later.
_BARE = "(?!</)[^\\s\"'`<]*+(?:<(?!/)[^\\s\"'`<]*+)*+"
_CLOSING = "(?<=.)[,;)\\]}]{1,4}$"
_ASSIGNED_NAME = f"[\\w\\-]*?{_NAME}\\s*+(?::|=(?!=))\\s*+{_QUOTE}?[^\\s\"'`]"
_ALONE = (
    f"(?<![{_RUN}])(?=[A-Za-z+/_\\-]*+[0-9]|{_KEY_PREFIXES})(?=[{_RUN}]{{{MIN_LENGTH}}})(?!{_ASSIGNED_NAME})"
    f"[{_RUN}]{{{MIN_LENGTH},}}+={{0,2}}"
)
#: A candidate together with the name that it belongs to, if there is one.
CANDIDATE = f"{_BEFORE_QUOTED}{_QUOTED}|{_BEFORE_BARE}{_BARE}|{_ALONE}"


def _share(value: Column, pattern: str) -> Column:
    """The part of a value's characters that lies in matches of ``pattern``."""
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)


def features() -> dict[str, Column]:
    """The features of a finding with columns value, before, after and path."""
    value, before, after = F.col("value"), F.lower("before"), F.lower("after")
    changes = "(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
    return {
        "length": F.length(value),
        "digits": _share(value, "[0-9]"),
        "upper": _share(value, "[A-Z]"),
        "hex": _share(value, "[0-9a-fA-F]"),
        "separators": _share(value, "[-_/+]"),
        "signs": _share(value, "[^\\w\\s/+.-]"),
        "spaces": _share(value, "\\s"),
        "code": value.rlike("^[A-Za-z_]\\w*(\\.[A-Za-z_]\\w*)*[(\\[]|^[A-Za-z_]+\\.[A-Za-z_.]+$|^[$%<{]").cast("int"),
        "changes": F.regexp_count(value, F.lit(changes)) / F.length(value),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "dictionary": _share(F.lower(value), "|".join(DICTIONARY)),
        "uuid": value.rlike("^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-").cast("int"),
        "key_prefix": value.rlike(f"^({_KEY_PREFIXES})").cast("int"),
        "assigned": before.rlike("[=:]\\s*[\"']?$").cast("int"),
        "quoted": (before.rlike("[\"']$") & after.rlike("^[\"']")).cast("int"),
        "secret_words": before.rlike(f"({_SECRET_WORDS})[\\w.-]*\\W*$").cast("int"),
        "harmless_words": before.rlike(f"\\b({_HARMLESS_WORDS})\\W*$").cast("int"),
        "placeholder": F.concat(before, F.lit(" "), F.lower(value)).rlike(_PLACEHOLDER_WORDS).cast("int"),
        "test_path": F.coalesce(F.lower("path").rlike(_TEST_PATHS), F.lit(False)).cast("int"),
    }


def _without_name(match: Column) -> Column:
    """A match of ``CANDIDATE`` without the name before it."""
    return F.regexp_replace(match, f"^(?:{_BEFORE_QUOTED}|{_BEFORE_BARE})(?=.)", "")


def _value(match: Column) -> Column:
    """The value in a match of ``CANDIDATE``: a bare one without what closes the text around it."""
    found = _without_name(match)
    return F.when(match.rlike(f"^{_BEFORE_QUOTED}(?=.)"), found).otherwise(F.regexp_replace(found, _CLOSING, ""))


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "path") -> DataFrame:
    """One row per candidate: doc_id, path, nth (from 0), before, value and after."""
    pattern = F.lit(CANDIDATE)
    found = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(path_col).alias("path"),
        F.regexp_extract_all(text_col, pattern, 0).alias("values"),
        F.col(text_col).alias("text"),
    ).filter(F.size("values") > 0)
    between = F.split("text", CANDIDATE, -1)
    return (
        found.select("doc_id", "path", "values", between.alias("between"))
        .select(
            "doc_id",
            "path",
            F.posexplode(
                F.zip_with(
                    "values",
                    F.arrays_zip(
                        F.slice("between", 1, F.size("values")).alias("before"),
                        F.slice("between", 2, F.size("values")).alias("after"),
                    ),
                    lambda match, near: F.struct(
                        _value(match).alias("value"),
                        F.right(
                            F.concat(near["before"], F.left(match, F.length(match) - F.length(_without_name(match)))),
                            F.lit(NEAR_BEFORE),
                        ).alias("before"),
                        F.left(
                            F.concat(F.substring(_without_name(match), F.length(_value(match)) + 1, F.length(match)), near["after"]),
                            F.lit(NEAR_AFTER),
                        ).alias("after"),
                    ),
                )
            ).alias("nth", "near"),
        )
        .select("doc_id", "path", "nth", "near.before", "near.value", "near.after")
    )


def _assembled(findings: DataFrame) -> DataFrame:
    columns = {f"feature_{name}": column.cast("double") for name, column in features().items()}
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(findings.withColumns(columns))


def fit_forest(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> RandomForestClassificationModel | None:
    """Trains on ``labelled`` findings: path, before, value, after and is_secret; without any there is no forest."""
    order = F.xxhash64("path", "before", "value", "after")
    sample = _assembled(labelled.orderBy(order, "value").limit(max_rows))
    sample = sample.select("features", F.col("is_secret").cast("double").alias("label"))
    kinds = sample.select("label").distinct().count()
    if kinds == 0:
        return None
    if kinds < 2:
        raise ValueError("labelled findings must hold both secrets and false alarms")
    return RandomForestClassifier(numTrees=40, maxDepth=7, seed=5).fit(sample)


def scan(
    docs: DataFrame,
    model: RandomForestClassificationModel | None,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "path",
) -> DataFrame:
    """Every candidate with its score and whether it is reported as a secret; without a model all are."""
    if model is None:
        found = candidates(docs, id_col, text_col, path_col)
        return found.withColumns({"score": F.lit(None).cast("double"), "is_secret": F.lit(True)})
    scored = model.transform(_assembled(candidates(docs, id_col, text_col, path_col)))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "path", "nth", "before", "value", "after", score.alias("score")).withColumn(
        "is_secret", F.col("score") >= 0.5
    )
