"""Find credentials in texts, with DataFrame functions only.

Wide patterns collect candidates: long runs of key characters, and whatever is assigned to a
credential word. Findings whose form or assignment settles what they are
label themselves, and a random forest learned from them removes false positives among all
the others: identifiers, digests, numbers and long words. It looks at length, character
transitions, dictionary coverage, the path of the document and the neighbouring words.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.llm.columns import packed, unpacked
from parcelgrid.llm.storage import stored

#: Runs of 16 or more key characters that hold a digit or many capitals.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,60}[0-9]|[A-Z]{16})[A-Za-z0-9+/_-]{16,}={0,2}"
#: Any value assigned to a credential word: in quotes, or up to white space without closing signs.
ASSIGNED_VALUE = (
    r"(?i)(?:pass(?:word|wd)?|secret|token|api_?key|credential|auth)[\"']?[ \t]*(?::=|=(?!=)|:(?!:))[ \t]*[\"']?"
    r"((?<=\")[^\"\r\n]+(?=\")|(?<=')[^'\r\n]+(?=')|[^\s\"']\S*?(?=[\"',;.)\]}>]*(?:\s|$)))"
)
#: Labelled findings that the forest is trained on, at most.
TRAINING_FINDINGS = 15_000
#: Characters before and after a finding that are searched for neighbouring words.
CONTEXT = 40
#: Characters of the parts in which a text is searched for them.
PART = 4096
REDACTED = "[REDACTED]"

#: Beginnings that providers give their keys.
ISSUED = r"^(AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|xox[abp]-|sk_live_|sk-|AIza|npm_)"
#: A credential word and an assignment right before the finding.
ASSIGNED = r"(?i)(pass(word|wd)?|secret|token|api_?key|credential|auth)[\"']?\s*(=|:|:=)\s*[\"']?$"
#: Names, types and calls, if they stand without quotes.
REFERENCE = r"^[A-Za-z_.]*[a-z][A-Za-z_.]*$|[(){}<>$\[\]]"
CREDENTIAL_WORD = r"(?i)(pass(word|wd)?|secret|token|key|credential|auth|bearer|login)"
HARMLESS_WORD = r"(?i)(sha-?\d*|md5|commit|checksum|digest|hash|uuid|version|isbn|order|card)"
TEST_PATH = r"(?i)(test|example|sample|fixture|mock|docs?/)"

#: Common parts of identifiers; random keys seldom hold them.
DICTIONARY = (
    "the and for with from that this have user name test data file index value config server "
    "client http www com org example page item list type time date order text image content "
    "document version number result system service account request response message table"
).split()

FEATURES = [
    "length", "transitions", "digits", "capitals", "variety", "covered",
    "in_test", "word_before", "assigned", "harmless_before", "quoted", "word_after",
    "credential_assigned", "reference",
]


def _with(value, use):
    """``use`` with a value that is worked out once, however often it is named there."""
    return F.transform(F.array(value), use)[0]


def _totals(numbers):
    """Running totals of a short array."""
    return F.aggregate(
        numbers,
        F.array().cast("array<int>"),
        lambda done, step: F.array_append(done, F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + step),
    )


def _long_totals(numbers):
    """Running totals of an array of any length.

    Each append copies the array before it, so it is summed in blocks of about the square root
    of its length.
    """

    def by_block(blocks):
        sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, x: total + x))
        return _with(_totals(sums), lambda ends: F.flatten(F.transform(blocks, lambda block, i: _with(
            F.when(i == 0, F.lit(0)).otherwise(F.get(ends, i - 1)),
            lambda first: F.transform(_totals(block), lambda x: x + first),
        ))))

    def in_blocks(own):
        width = F.ceil(F.sqrt(F.size(own))).cast("int")
        starts = F.sequence(F.lit(1), F.size(own), width)
        return _with(F.transform(starts, lambda start: F.slice(own, start, width)), by_block)

    return _with(numbers, in_blocks)


def _occurrences(pattern: str, group: int):
    """Every match of a group that ends the pattern, as its character position from 1, a colon
    and the match."""
    whole, values = (F.regexp_extract_all("text", F.lit(pattern), F.lit(i)) for i in (0, group))
    steps = F.zip_with(
        F.split("text", pattern), whole, lambda gap, own: F.length(gap) + F.coalesce(F.length(own), F.lit(0))
    )
    found = F.zip_with(
        _long_totals(steps), values, lambda end, own: F.concat((end - F.length(own) + 1).cast("string"), F.lit(":"), own)
    )
    return F.filter(found, lambda x: x.isNotNull())


def _context(parts, first, size):
    """``size`` characters of the text from position ``first``, out of its overlapping parts."""
    part = F.get(parts, F.floor((first - 1) / PART).cast("int"))
    return F.coalesce(F.substring(part, (first - 1) % PART + 1, size), F.lit(""))


def find_candidates(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Every occurrence of a candidate in each document with the text around it.

    Returns ``doc_id``, ``path``, ``candidate``, ``at`` (character position from 1),
    ``before`` and ``after``. ``path`` names the column that tells where a document comes
    from. Null and empty texts have no candidates.
    """
    where = F.col(path).cast("string") if path else F.lit("")
    found = F.array_union(_occurrences(CANDIDATE, 0), _occurrences(ASSIGNED_VALUE, 1))
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PART))
    parts = F.transform(starts, lambda start: F.substring(F.col("text"), start, F.lit(PART + CONTEXT)))

    def described(parts):
        def describe(entry):
            at = F.substring_index(entry, ":", 1)
            candidate = F.substring(entry, F.length(at) + 2, F.length(entry))
            place = at.cast("int")
            first = F.greatest(place - CONTEXT, F.lit(1))
            return F.struct(
                candidate.alias("candidate"),
                place.alias("at"),
                _context(parts, first, place - first).alias("before"),
                _context(parts, place + F.length(candidate), F.lit(CONTEXT)).alias("after"),
            )

        return F.transform(found, describe)

    return documents.select("doc_id", where.alias("path"), F.inline(_with(parts, described)))


def _share(column: str, pattern: str):
    """The share of characters that ``pattern`` matches."""
    left = F.length(F.regexp_replace(column, pattern, ""))
    return 1 - left / F.length(column)


def add_features(findings: DataFrame) -> DataFrame:
    """Add the numbers that the forest looks at."""
    candidate = "candidate"
    kinds = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    features = {
        "length": F.length(candidate),
        "transitions": F.regexp_count(candidate, F.lit(kinds)) / F.length(candidate),
        "digits": _share(candidate, "[0-9]"),
        "capitals": _share(candidate, "[A-Z]"),
        "variety": F.size(F.array_distinct(F.split(candidate, ""))) / F.length(candidate),
        "covered": _share(candidate, f"(?i)({'|'.join(DICTIONARY)})"),
        "in_test": F.coalesce(F.col("path").rlike(TEST_PATH), F.lit(False)),
        "word_before": F.col("before").rlike(CREDENTIAL_WORD),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$"),
        "harmless_before": F.col("before").rlike(HARMLESS_WORD),
        "quoted": F.col("before").rlike(r"[\"']$"),
        "word_after": F.col("after").rlike(CREDENTIAL_WORD),
        "credential_assigned": F.col("before").rlike(ASSIGNED),
        "reference": F.col(candidate).rlike(REFERENCE) & ~F.col("before").rlike(r"[\"']$"),
    }
    return findings.withColumns({name: value.cast("double") for name, value in features.items()})


def settled():
    """1 for findings that are credentials by form, 0 for plain numbers and words, else null."""
    assigned, reference = F.col("credential_assigned") == 1, F.col("reference") == 1
    secret = F.col("candidate").rlike(ISSUED) | (assigned & ~reference)
    plain = assigned & reference
    plain |= F.col("candidate").rlike("^[0-9-]+$") | F.col("before").rlike(HARMLESS_WORD)
    plain |= (F.col("covered") > 0.6) | F.col("candidate").rlike("^[A-Za-z/_-]*[0-9]{0,4}$")
    return F.when(secret, 1.0).when(plain, 0.0)


def _vectors(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(findings)


def train(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """Learn from findings with features and ``label`` (1.0 credential, 0.0 not, or null).

    At most ``TRAINING_FINDINGS`` are used, picked by a hash. Without both labels there is
    nothing to learn and no model.
    """
    known = labelled.filter("label is not null").select(*FEATURES, "label", "candidate", "doc_id", "at")
    picked = known.orderBy(F.xxhash64("candidate"), "candidate", "doc_id", "at").limit(TRAINING_FINDINGS)
    picked = stored(picked, "findings")
    if picked.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="label", numTrees=30, maxDepth=6, seed=7)
    return forest.fit(_vectors(picked))


def judge(findings: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """Add ``score``, the share of the forest that takes a finding for a credential.

    Without a model the score is the label that the form gives, or 0.5.
    """
    if model is None:
        return findings.withColumn("score", F.coalesce(settled(), F.lit(0.5)))
    judged = model.transform(_vectors(findings))
    return judged.withColumn("score", vector_to_array("probability")[1])


def scan(documents: DataFrame, path: str | None = None) -> DataFrame:
    """All candidates of all documents with their scores; above 0.5 they are credentials.

    Returns ``doc_id``, ``candidate``, ``at`` and ``score``.
    """
    findings = stored(add_features(find_candidates(documents, path)), "candidates")
    model = train(findings.withColumn("label", settled()))
    return judge(findings, model).select("doc_id", "candidate", "at", "score")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of every document; the credentials themselves are given as digests."""
    found = scan(spark.read.parquet(f"{root}/documents.parquet"), "source")
    return found.select(
        "doc_id",
        F.col("at").cast("long").alias("position"),
        F.length("candidate").cast("long").alias("n_chars"),
        F.sha2("candidate", 256).alias("candidate_sha256"),
        "score",
        (F.col("score") > 0.5).alias("is_secret"),
    )


def _without(text, secret):
    """Replace a credential: long ones anywhere, others as whole words.

    Plain words and numbers under 8 characters may mean something else in other places, so
    they are replaced only where they are assigned.
    """
    before = F.when(secret.rlike(r"^\w{1,7}$"), r"(?<=[=:][ \t]{0,9}[\"']?)").otherwise("(?<![A-Za-z0-9])")
    literal = F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    word = F.concat(before, F.lit(r"\Q"), literal, F.lit(r"\E(?![A-Za-z0-9])"))
    short = F.regexp_replace(text, word, F.lit(REDACTED))
    return F.when(F.length(secret) < 16, short).otherwise(F.replace(text, secret, F.lit(REDACTED)))


def redact(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Replace every credential in ``text`` by a fixed mark and keep all documents.

    ``n_chars``, where there is such a column, follows the new text. Rows that share a
    ``doc_id`` lose the credentials found in any of them.
    """
    secrets = scan(documents, path).filter("score > 0.5")
    secrets = secrets.groupBy("doc_id").agg(F.array_sort(F.collect_set("candidate")).alias("found_secrets"))
    secrets = secrets.withColumnRenamed("doc_id", "secret_doc_id")
    own = [c for c in ("doc_id", "text", "n_chars") if c in documents.columns]
    joined = packed(documents, *own).join(secrets, F.col("doc_id") == F.col("secret_doc_id"), "left")
    longest = F.expr("array_sort(found_secrets, (a, b) -> length(b) - length(a))")
    clean = F.aggregate(longest, F.col("text"), _without)
    out = joined.withColumn("text", F.when(F.col("found_secrets").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in own:
        kind = documents.schema["n_chars"].dataType
        length = F.when(F.col("found_secrets").isNotNull(), F.length("text").cast(kind))
        out = out.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return unpacked(out, documents.columns, *own)
