"""Personal data in texts, and the words around it that would give it away.

Patterns find mail addresses, IP addresses, card and phone numbers.  Other words of the same text may reveal them as
well: from corpus-wide counts each term gets the share of an entity's information that it discloses, its pointwise
mutual information over the entity's own.  Terms above a threshold are marked in every text that holds the entity,
wherever they stand, and can be generalised with the rest.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.llm.common import read_table, stored

#: Java patterns.  Possessive quantifiers and the conditions before each start keep the search linear in long runs; they
#: match what the plain patterns match.  A card run outside 14 to 19 digits is no match here.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"\p{L}[\p{L}\p{N}]{3,}"
BLOCK = 256
SPAN = "struct<start: int, kind_no: int, end: int, kind: string>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _small_part(part: Column) -> Column:
    digits = F.ltrim(part, F.lit("0"))
    return (F.length(digits) < 3) | ((F.length(digits) == 3) & (digits <= "255"))


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), _small_part),
    "card": lambda m: F.call_function("luhn_check", _digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once however often it is named there."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _in_blocks(items: Column, start: int, advance: Callable[[Column, Column], Column], part: Callable[[Column, Column], Column]) -> Column:
    """The joined results of `part(block, state)` for the blocks of an array.

    `advance(state, block)` gives the state after a block.  Arrays grow by copying, so a fold over many items at once
    would take the square of their number; blocks keep it near the number itself.
    """

    def joined(items: Column) -> Column:
        last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
        return _bound(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK))), over)

    def over(blocks: Column) -> Column:
        states = F.aggregate(blocks, F.array(F.lit(start)), lambda known, block: F.concat(known, F.array(advance(F.element_at(known, -1), block))))
        return F.flatten(F.zip_with(blocks, F.slice(states, F.lit(1), F.size(blocks)), part))

    return _bound(items, joined)


def _spans(text: Column, pattern: Column, kind: str, number: int, valid: Callable[[Column], Column]) -> Column:
    """Where the pattern matches, in code points: the lengths of the pieces between matches and of the matches add up."""
    matches, empty = F.regexp_extract_all(text, pattern, F.lit(0)), F.array().cast(f"array<{SPAN}>")
    steps = F.zip_with(F.transform(F.split(text, pattern), F.length), matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    after = lambda at, x: at + x["gap"] + F.coalesce(F.length(x["match"]), F.lit(0))

    def step(state: Column, x: Column) -> Column:
        end = after(state["at"], x)
        span = F.struct((state["at"] + x["gap"]).alias("start"), F.lit(number).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"))
        found = F.when(x["match"].isNotNull() & valid(x["match"]), F.concat(state["out"], F.array(span))).otherwise(state["out"])
        return F.struct(end.alias("at"), found.cast(f"array<{SPAN}>").alias("out"))

    found = _in_blocks(
        steps, 0, lambda at, block: F.aggregate(block, at, after),
        lambda block, at: F.aggregate(block, F.struct(at.alias("at"), empty.alias("out")), step, lambda s: s["out"]),
    )
    return F.when(F.regexp_like(text, pattern), found).otherwise(empty)


def personal_data(text: Column) -> Column:
    """All valid matches as an array of start, kind_no, end (exclusive) and kind, in order of start and kind."""
    found = [_spans(text, F.lit(p), kind, i, VALID[kind]) for i, (kind, p) in enumerate(PATTERNS.items())]
    return F.sort_array(F.concat(*found))


def _placed_terms(texts: DataFrame) -> DataFrame:
    """(content, term, places): the terms of each text, hashed in lower case, with start and end of all their places."""
    gaps, found = F.split("text", F.lit(TERM)), F.regexp_extract_all("text", F.lit(TERM), F.lit(0))
    steps = F.zip_with(gaps, found, lambda gap, match: F.struct((F.length(gap) + F.length(match)).alias("step"), F.length(match).alias("n"), F.xxhash64(F.lower(match)).alias("term")))
    each = texts.select("content", F.posexplode(steps).alias("at", "x")).where("x.n is not null")
    end = F.sum("x.step").over(Window.partitionBy("content").orderBy("at")).cast("int")
    each = each.select("content", "x.term", end.alias("end"), F.col("x.n").alias("n"))
    return each.groupBy("content", "term").agg(F.collect_list(F.struct((F.col("end") - F.col("n")).alias("start"), "end")).alias("places"))


def _text_counts(texts: DataFrame) -> DataFrame:
    """(term, n_term): in how many different texts each term stands."""
    copies = stored(texts.groupBy("content").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    terms = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), lambda x: F.xxhash64(F.lower(x))))
    share = (1 / F.coalesce("copies", F.lit(1))).alias("share")
    return texts.join(copies, "content", "left").select(share, F.explode(terms).alias("term")).groupBy("term").agg(F.round(F.sum("share")).alias("n_term"))


def disclosing_terms(texts: DataFrame, values: DataFrame, terms: DataFrame, *, threshold: float) -> DataFrame:
    """(content, places) of the terms that disclose at least `threshold` of the information of an entity in their text.

    `values` has a row for each text and entity in it, `terms` one for each of these texts and term.  Counts are
    different texts of the whole corpus, so the copies of a text count once, and a term that stands only in the one text
    with a value discloses it.
    """
    total = F.lit(float(texts.select("content").distinct().count()))
    # Entities that stand in the same texts have the same terms: they count as one, so a long list of values costs no more.
    alike = values.groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor("content").alias("held"))
    owners = values.join(alike, "entity").select("content", "n_entity", F.xxhash64("n_entity", "held").alias("owner")).distinct()
    own = F.log(total / F.col("n_entity"))
    passes = lambda n_both: F.log(total * n_both / (F.col("n_term") * F.col("n_entity"))) >= threshold * own
    # No pair stands in more texts than its entity, so this drops none that could pass.
    most = owners.agg(F.max(F.pow("n_entity", F.lit(threshold)) * F.pow(total, F.lit(1 - threshold)))).first()[0] or 0.0
    rare = _text_counts(texts).where(F.col("n_term") <= most + 1)
    pairs = stored(terms.join(rare, "term").join(owners, "content").where((own > 0) & passes(F.col("n_entity"))), "pairs")
    told = pairs.groupBy("owner", "term", "n_entity", "n_term").agg(F.count("*").alias("n_both")).where(passes(F.col("n_both")))
    return pairs.join(told.select("owner", "term"), ["owner", "term"], "left_semi").select("content", "places")


def private_spans(docs: DataFrame, *, id: Column, text: Column, threshold: float = 0.9) -> DataFrame:
    """(id, mark, base, terms) for each row of `docs`: spans of personal data, and of terms that disclose it.

    `mark` is a hash of id and text, for joins.  Missing texts are empty.  A term is a word of four characters or more.
    Its spans leave out what lies inside personal data.  Without any personal data there are no spans at all.
    """
    content = docs.select(id.alias("id"), F.xxhash64(id, text).alias("mark"), F.coalesce(text, F.lit("")).alias("text"))
    content = content.withColumn("content", F.xxhash64("text"))
    base = content.withColumn("base", personal_data(F.col("text")))
    found = stored(base.withColumn("text", F.when(F.size("base") > 0, F.col("text"))), "personal")
    holders = found.where("text is not null").select("content", "text", "base").dropDuplicates(["content"])
    value = F.substring(F.col("text"), F.col("span.start") + 1, F.col("span.end") - F.col("span.start"))
    values = holders.select("content", "text", F.explode("base").alias("span")).select("content", F.xxhash64("span.kind", value).alias("entity"))
    told = disclosing_terms(content, stored(values.distinct(), "values"), _placed_terms(holders), threshold=threshold)
    span = lambda x: F.struct(x["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind_no"), x["end"].alias("end"), F.lit("term").alias("kind"))
    told = told.groupBy("content").agg(F.transform(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))), span).alias("told"))
    told = stored(told, "told")
    clear = F.filter("told", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return found.join(told, "content", "left").select("id", "mark", "base", F.coalesce(clear, F.array()).cast(f"array<{SPAN}>").alias("terms"))


def generalised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    reach = lambda at, block: F.greatest(at, F.array_max(F.transform(block, lambda x: x["end"])))

    def part(block: Column, start: Column) -> Column:
        # Places are counted from the block's own piece of the text, as each one is found by counting characters.
        def replaced(piece: Column) -> Column:
            def step(state: Column, x: Column) -> Column:
                new = x["start"] >= state["at"]
                before = F.substring(piece, state["at"] - start + 1, x["start"] - state["at"])
                out = F.when(new, F.concat(state["out"], before, F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise(state["out"])
                return F.struct(F.greatest(state["at"], x["end"]).alias("at"), out.alias("out"))

            return F.aggregate(block, F.struct(start.alias("at"), F.lit("").alias("out")), step, lambda s: s["out"])

        return F.array(_bound(F.substring(text, start + 1, reach(start, block) - start), replaced))

    whole = lambda x: F.concat(F.array_join(_in_blocks(x, 0, reach, part), ""), F.substring(text, reach(F.lit(0), x) + 1, F.length(text)))
    return F.when(F.size(spans) > 0, _bound(F.sort_array(spans), whole)).otherwise(text)


def sanitised(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text and more) with personal data and disclosing terms generalised; columns as they are."""
    spans = private_spans(docs, id=F.col("doc_id"), text=F.col("text")).dropDuplicates(["mark"])
    spans = spans.select(F.col("mark").alias("_mark"), F.concat("base", "terms").alias("_spans")).where(F.size("_spans") > 0)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("mark")).join(spans, F.col("mark") == F.col("_mark"), "left")
    text = F.when(F.col("_spans").isNotNull(), generalised(F.col("row.text"), F.col("_spans"))).otherwise(F.col("row.text"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, with the terms that would disclose it."""
    rows = private_spans(read_table(spark, folder, "documents"), id=F.col("doc_id"), text=F.col("text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select(
        F.col("id").alias("doc_id"), *(count(kind) for kind in PATTERNS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat("base", "terms"))).alias("spans"),
    )
