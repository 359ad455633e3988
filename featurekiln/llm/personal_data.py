"""Personal data in texts: direct identifiers by pattern, and the words that give them away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  A word on the same line may reveal such an identifier although it isn't
one, as a rare name next to a phone number does.  How strongly it does is estimated
from the whole corpus: with N documents, an identifier found in ``n`` of them has an
information of ``log(N / n)``, of which a word discloses the share

    log(N * together / (n * found)) / log(N / n)

where ``found`` is the number of documents with the word and ``together`` the number
of different lines that hold both.  Words beyond ``REMOVE`` are removed, words beyond
``GENERALISE`` are replaced by a general label.  Copies of one line count once, and a
word needs ``MIN_LINES`` lines, so that text that is merely repeated isn't touched.

Defined results: NULL counts as empty.  Rows with equal texts have equal spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.columns import matches
from featurekiln.sources.tables import materialize, new_run_dir, read_table

#: The patterns take a run of characters whole and start only at its beginning or after the last
#: match, which finds the same as trying every start, but in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What the text must hold for a pattern to match at all.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
KINDS = [*PATTERNS, "term"]
TERM = r"\p{L}{3,}"
IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"

#: Characters of a line that count as near an identifier, on either side.
NEAR = 160
MIN_LINES, GENERALISE, REMOVE = 3, 0.75, 0.9


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(IP),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", F.substring(digits, 1, 19)),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _terms(part: Column, offset: Column) -> Column:
    return F.transform(matches(part, TERM), lambda m: F.struct(
        F.lower(m["value"]).alias("term"), (m["start"] + offset).alias("start"), (m["end"] + offset).alias("end")))


def _identifiers(text: Column, kind: str) -> Column:
    """Matches of one kind with the terms near them, as an array."""

    def described(m: Column) -> Column:
        before = F.substring_index(F.right(m["before"], F.lit(NEAR)), "\n", -1)
        after = F.substring_index(F.left(m["after"], F.lit(NEAR)), "\n", 1)
        value = F.lower(m["value"]) if kind == "email" else F.regexp_replace(m["value"], "[^0-9.]" if kind == "ip" else "[^0-9]", "")
        return F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"),
            F.concat(F.lit(f"{kind}:"), value).alias("identifier"),
            F.xxhash64(before, after).alias("line"),
            F.concat(_terms(before, m["start"] - F.length(before)), _terms(after, m["end"])).alias("terms"),
        )

    found = F.transform(F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"])), described)
    possible = text.rlike("[0-9]") if HINTS[kind] is None else text.contains(HINTS[kind])
    return F.when(possible, found)


def base_spans(documents: DataFrame) -> DataFrame:
    """doc_id, two hashes of the text, and its identifiers in order."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", *(_identifiers(F.col("text"), kind).alias(kind) for kind in PATTERNS))
    spans = F.filter(F.array(*PATTERNS), lambda found: found.isNotNull())
    return rows.select(
        "doc_id", F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), "text").alias("text_b"),
        F.sort_array(F.flatten(spans)).alias("identifiers"),
    )


def disclosing_terms(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Words (identifier, term) that reveal an identifier, with the disclosed ``share``."""
    lines = found.select(F.explode("identifiers").alias("i")).select("i.identifier", "i.line", F.explode("i.terms.term").alias("term"))
    together = lines.distinct().groupBy("identifier", "term").agg(F.count("*").alias("together"))
    together = together.where(F.col("together") >= MIN_LINES)
    identifiers = found.select(F.explode(F.array_distinct("identifiers.identifier")).alias("identifier"))
    identifiers = identifiers.groupBy("identifier").agg(F.count("*").alias("n"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    words = documents.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("found"))
    total = found.count()
    information = F.log(F.lit(total) / F.col("n"))
    share = F.when(F.col("n") < total, 1 + F.log(F.least(F.lit(1.0), F.col("together") / F.col("found"))) / information)
    joined = together.join(words, "term").join(identifiers, "identifier")
    return joined.select("identifier", "term", share.alias("share")).where(F.col("share") >= GENERALISE)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, text_a, text_b and ``spans``: an array of (start, rank, end, kind, label) in order.

    ``label`` is what ``sanitised_documents`` puts in a span's place.
    """
    run_dir = new_run_dir(documents.sparkSession, "personal_data")
    found = materialize(base_spans(documents), f"{run_dir}/identifiers")
    disclosing = materialize(disclosing_terms(documents, found), f"{run_dir}/disclosing")
    near = found.select("text_a", "text_b", F.explode("identifiers").alias("i"))
    near = near.select("text_a", "text_b", "i.identifier", F.explode("i.terms").alias("t"))
    near = near.select("text_a", "text_b", "identifier", "t.*").join(disclosing, ["identifier", "term"])
    label = F.when(F.max("share") >= REMOVE, "").otherwise("[TERM]")
    terms = near.groupBy("text_a", "text_b", "start", "end").agg(label.alias("label"))
    terms = terms.groupBy("text_a", "text_b").agg(F.collect_list(F.struct(
        "start", F.lit(len(PATTERNS)).alias("rank"), "end", F.lit("term").alias("kind"), "label")).alias("terms"))
    outside = F.filter("terms", lambda t: ~F.exists("identifiers", lambda i: (i["start"] < t["end"]) & (t["start"] < i["end"])))
    kind = F.array(*map(F.lit, KINDS))
    base = F.transform("identifiers", lambda i: F.struct(
        i["start"].alias("start"), i["rank"].alias("rank"), i["end"].alias("end"), F.get(kind, i["rank"]).alias("kind"),
        F.concat(F.lit("["), F.upper(F.get(kind, i["rank"])), F.lit("]")).alias("label")))
    spans = F.when(F.col("terms").isNull(), base).otherwise(F.sort_array(F.concat(base, outside)))
    return found.join(terms, ["text_a", "text_b"], "left").select("doc_id", "text_a", "text_b", spans.alias("spans"))


def sanitised_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with each span in ``text`` replaced by its label, or removed."""
    found = find_personal_data(documents).where(F.size("spans") > 0).dropDuplicates(["text_a", "text_b"])
    same = (F.xxhash64("d.text") == F.col("f.text_a")) & (F.xxhash64(F.lit(1), "d.text") == F.col("f.text_b"))
    text = F.col("d.text")
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        out = F.when(span["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], gap, span["label"]))
        return F.struct(out.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = F.aggregate("f.spans", start, add, lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    clean = F.when(F.col("f.spans").isNull(), text).otherwise(rest).alias("text")
    columns = [clean if name == "text" else F.col(f"d.`{name}`") for name in documents.columns]
    return documents.alias("d").join(found.alias("f"), same, "left").select(*columns)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the identifiers in every document, a digest of their places, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
