"""Finding leaked credentials, with DataFrame operations and a random forest that removes false alarms."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscope.llm.sampling import hash_sample
from segscope.session import cut_lineage

#: Words near a credential, and words near a string that only looks like one.
SECRET_WORDS = ["token", "secret", "password", "passwd", "pwd", "apikey", "api_key", "key", "auth", "bearer", "credential", "private", "passphrase", "passcode"]
HARMLESS_WORDS = ["commit", "checksum", "sha1", "sha256", "md5", "digest", "hash", "revision", "example", "uuid", "etag", "id"]

#: Characters that are looked at on either side of a candidate.
AROUND = 24
#: Any character.  The key sign, which is beyond 16 bits, makes Java count whole characters when it looks back.
ANY = "[\\s\\S\U0001F511]"
#: What stands before and behind a place, as groups.
BEFORE = rf"(?<=(\A{ANY}{{0,{AROUND - 1}}}|{ANY}{{{AROUND}}}))"
BEHIND = rf"(?=({ANY}{{0,{AROUND}}}))"
#: A long unbroken string with a digit.
LONG = rf"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])(?=[A-Za-z0-9+/_\-]{{16}}){BEFORE}([A-Za-z0-9+/_\-]{{16,}}={{0,2}}){BEHIND}"
#: A credential word and the sign that assigns a value to it.
ASSIGNS = rf"(?:{'|'.join(SECRET_WORDS)})[a-z0-9_\-]{{0,16}}[\"'`\]]{{0,2}}[ \t]{{0,8}}[=:]{{1,3}}>?"
QUOTED = r"(?<=\")(?:[^\"\\\r\n]|\\.)++(?=\")|(?<=')(?:[^'\\\r\n]|\\.)++(?=')|(?<=`)[^`\r\n]++(?=`)"
#: Up to white space or the next assignment, without closing punctuation.
UNQUOTED = rf"(?![\"'`]|{ASSIGNS})(?:(?![&;,?][\"']?[\w.\-]{{1,64}}[\"']?[=:]|[,;.)\]}}\"'`]{{1,8}}(?:\s|\z))\S)++"
#: A value assigned to a credential word.  Quoted values are searched again, as they may hold assignments.
ASSIGNED = rf"(?i){ASSIGNS}\s{{0,8}}[\"'`]?+{BEFORE}(?=({QUOTED}|{UNQUOTED}){BEHIND})(?:(?<=[\"'`])|{UNQUOTED})"
#: Labelled findings that the forest is fitted on, by a hash of the candidate.
FIT_FINDINGS = 10_000
TREES = 30
DEPTH = 6

#: Common parts of English words and identifiers.
DICTIONARY = [
    "tion", "ing", "the", "and", "ent", "ment", "able", "ness", "ly", "er", "est", "pre", "con", "pro", "com", "for", "with", "that",
    "this", "name", "file", "test", "data", "user", "class", "get", "set", "path", "type", "list", "value", "index", "string", "http",
]


def _places(docs: DataFrame, pattern: str) -> DataFrame:
    """Each match of a pattern whose groups are the text before it, the candidate and the text behind it."""
    groups = [F.regexp_extract_all("text", F.lit(pattern), k).alias(name) for k, name in enumerate(["before", "candidate", "behind"], 1)]
    found = docs.where(F.col("text").rlike(pattern)).select("doc_id", "path", *groups)
    return found.select("doc_id", F.inline(F.arrays_zip("candidate", "before", "behind")), "path")


def find_candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """``(doc_id, candidate, before, behind, path)``: strings that may be credentials, at each place with the text around it.

    These are unbroken strings of 16 characters or more with a digit, and all
    values assigned to a credential word, whatever their length and
    characters.  A value without quotes ends at white space.
    """
    docs = docs.select("doc_id", "text", (F.lit("") if path is None else path).alias("path"))
    return _places(docs, LONG).unionByName(_places(docs, ASSIGNED))


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))


def features(findings: DataFrame) -> DataFrame:
    """Add the numbers that the forest looks at, as the vector ``features``."""
    c, near = F.col("candidate"), F.lower(F.concat("before", F.lit(" "), "behind"))
    any_of = lambda names: "(?i)(" + "|".join(names) + ")"
    columns = {
        "f_length": F.length(c).cast("double"),
        "f_digit_letter": _share(c, r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"),
        "f_case": _share(c, r"(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "f_digits": _share(c, "[0-9]"),
        "f_marks": _share(c, r"[^\p{L}\p{N}]"),
        "f_vowel_pairs": _share(c, "(?i)(?<=[aeiou])[bcdfghlmnprstvw]"),
        "f_hex": F.when(c.rlike(r"\A[0-9a-f]+\z"), 1.0).otherwise(0.0),
        "f_dictionary": 1 - F.length(F.regexp_replace(c, any_of(DICTIONARY), "")) / F.greatest(F.length(c), F.lit(1)),
        "f_secret_word": F.when(near.rlike(r"(?<![a-z])(" + "|".join(SECRET_WORDS) + ")(?![a-z])"), 1.0).otherwise(0.0),
        "f_harmless_word": F.when(near.rlike(r"(?<![a-z])(" + "|".join(HARMLESS_WORDS) + ")(?![a-z])"), 1.0).otherwise(0.0),
        "f_assigned": F.when(F.col("before").rlike(r"[=:]>?\s*[\"'`]?\z"), 1.0).otherwise(0.0),
        "f_test_path": F.when(F.lower("path").rlike("test|example|sample|doc|lock"), 1.0).otherwise(0.0),
    }
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(findings.withColumns(columns)).drop(*columns)


def fit_filter(findings: DataFrame, seed: int = 17) -> RandomForestClassificationModel:
    """Learn from ``(candidate, before, behind, path, is_secret)`` which candidates are real.

    Uses at most ``FIT_FINDINGS`` rows; null texts count as empty and rows
    without a label are left out.
    """
    known = findings.where("candidate IS NOT NULL AND is_secret IS NOT NULL").fillna("", ["before", "behind", "path"])
    known = hash_sample(known, FIT_FINDINGS, "candidate", "before")
    rows = features(known.withColumn("label", F.col("is_secret").cast("double"))).select("features", "label")
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed).fit(cut_lineage(rows.repartition(8)))


def find_secrets(docs: DataFrame, forest: RandomForestClassificationModel, path: Column | None = None) -> DataFrame:
    """``(doc_id, secret, before, score)``: the candidates in whole texts that the forest takes for credentials.

    A string that a document repeats is judged at each place, and the place of
    the highest score counts.  Null and empty texts have no row, repeated rows
    of a document change nothing, and other columns are ignored.
    """
    found = find_candidates(docs, path).fillna("", ["path"])
    scored = forest.transform(features(found)).withColumn("score", vector_to_array("probability")[1])
    best = scored.where("score >= 0.5").groupBy("doc_id", "candidate").agg(F.max(F.struct("score", "before")).alias("best"))
    return best.select("doc_id", F.col("candidate").alias("secret"), "best.before", "best.score")
