"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optsense.session import stored

#: Bits in one bitmap of Spark's bitmap functions, bits of a filter per key it holds (more for whole
#: lines, as their texts weigh more), and the most bitmaps a filter has, 64 MiB.
_BITMAP_BITS = 32768
_BITS_PER_KEY = 64
_BITS_PER_LINE = 1024
_MOST_BITMAPS = 16384


def _count(text: Column, char: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char), F.lit("")))


def _half_keys(line: str, n: str) -> Column:
    """Keys of which two lines that differ in one word share at least one.

    If the shorter line has ``t`` words, the edit leaves either its first half or its second half
    as it is. A line of ``n`` words may be the shorter or the longer one, so ``t`` is n or n - 1.
    """
    keys = []
    for t in (n, f"({n} - 1)"):
        keys.append(F.expr(f"xxhash64({t}, substring_index({line}, ' ', {t} div 2))"))
        keys.append(F.expr(f"xxhash64(-{t}, substring_index({line}, ' ', {t} div 2 - {t}))"))
    return F.array(*keys)


def _differ_by_one_word(a: Column, b: Column) -> Column:
    """Whether one word inserted, deleted or replaced turns one line's words into the other's."""

    def shared(x: Column, y: Column) -> Column:
        at = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(at == 0, F.size(x)).otherwise(at - 1)

    return shared(a, b) + shared(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that isn't blank, with its place and a 128-bit key."""
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
    return lines.where(F.trim("line") != "").select(
        F.struct("doc", "line_no").alias("place"), "line",
        F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low"),
    )


def _maybe_among(rows: DataFrame, chosen: DataFrame, *keys: str, bits: int = _BITS_PER_KEY) -> DataFrame:
    """``rows`` without nearly all whose ``keys`` aren't in ``chosen``, a stored table.

    ``bits`` times as many bits as ``chosen`` has rows, up to a limit, make a filter that every task
    gets; one is set per chosen key. So other rows are never shuffled, however large ``chosen`` is.
    A few others pass, and more of them beyond the limit; an exact join has to follow.
    """
    bitmaps = min(_MOST_BITMAPS, 1 + chosen.count() * bits // _BITMAP_BITS)
    position = F.pmod(F.xxhash64(*keys), F.lit(_BITMAP_BITS * bitmaps)).alias("position")
    bitmaps = (
        chosen.select(position).distinct()
        .select(F.expr(f"position div {_BITMAP_BITS}").alias("bitmap_no"), (F.col("position") % _BITMAP_BITS).alias("bit"))
        .repartition("bitmap_no").groupBy("bitmap_no").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    bit = f"position % {_BITMAP_BITS}"
    is_set = f"getbit(cast(conv(hex(substring(bitmap, cast({bit} div 8 + 1 as int), 1)), 16, 10) as int), cast({bit} % 8 as int))"
    return (
        rows.withColumn("position", position)
        .join(F.broadcast(stored(bitmaps, "key-filter")), F.expr(f"position div {_BITMAP_BITS} = bitmap_no and {is_set} = 1"), "left_semi")
        .drop("position")
    )


def _variants(candidates: DataFrame) -> DataFrame:
    """``variant`` keys of each line without its ``i``-th word, and at -1 of the whole line.

    A sequence of words has the key of all its words and their places, joined by exclusive or. So
    running keys from the left, of the words as they stand and moved up by one, give the key of
    every variant without building its text.
    """
    running = "aggregate({}, array(0L), (seen, key) -> array_append(seen, seen[size(seen) - 1] ^ key))"
    return (
        candidates.withColumns({
            "here": F.expr("transform(words, (word, i) -> xxhash64(word, i))"),
            "moved": F.expr("transform(words, (word, i) -> xxhash64(word, i - 1))"),
        })
        .withColumns({"before": F.expr(running.format("here")), "after": F.expr(running.format("moved")), "n": F.size("words")})
        .select(
            "high", "low", "place",
            F.posexplode(F.expr(
                "concat(array(before[n] ^ n), transform(sequence(0, n - 1), i -> before[i] ^ after[n] ^ after[i + 1] ^ (n - 1)))"
            )).alias("i", "variant"),
        )
        .withColumn("i", F.col("i") - 1)
    )


def _kept_near_copies(links: DataFrame) -> DataFrame:
    """For each line that goes, the earliest near copy that stays: ``place``, ``earlier``.

    ``links`` joins lines to earlier near copies. In order of places, a line stays if none of those
    stays. Each pass decides the lines whose earlier ones are decided, so there are as many passes
    as the longest chain of near copies has lines; a pass reads only what is still open.
    """
    gone = None
    while not links.isEmpty():
        staying = links.select(F.col("earlier").alias("place")).join(links, "place", "left_anti").distinct()
        found = stored(links.join(staying.select(F.col("place").alias("earlier")), "earlier").groupBy("place").agg(F.min("earlier").alias("earlier")), "near-copies")
        gone = found if gone is None else gone.unionByName(found)
        decided = found.select("place")
        links = stored(
            links.join(decided, "place", "left_anti").join(decided.select(F.col("place").alias("earlier")), "earlier", "left_anti")
            .select("place", "earlier"),
            "open-links",
        )
    return links if gone is None else gone


def _near_links(candidates: DataFrame) -> DataFrame:
    """Lines and earlier near copies of theirs: ``place``, ``earlier`` (a place).

    ``candidates`` has distinct lines: key, place and ``words``. Each line is turned into all its
    variants with one word deleted. Equal variants with the same word missing differ by a replaced
    word, and a variant that equals a whole line by an inserted one. Each line meets only the
    earliest of such a group, never all others.
    """
    variants = _variants(candidates)
    met = (
        variants.groupBy("variant").agg(F.min("high").alias("least"), F.max("high").alias("most"))
        .where("least != most").select("variant")
    )
    met = stored(met, "shared-variants")
    variants = stored(_maybe_among(variants, met, "variant").join(met, "variant", "left_semi"), "variants")
    whole = variants.where("i = -1").select("variant", F.col("place").alias("earlier"))
    earliest = stored(variants.groupBy("variant", "i").agg(F.min("place").alias("earlier")), "earliest")
    inserted = earliest.where("i >= 0").groupBy("variant").agg(F.min("earlier").alias("earlier"))
    links = (
        variants.join(earliest, ["variant", "i"])
        .unionByName(variants.where("i = -1").join(stored(inserted, "earliest-longer"), "variant"))
        .unionByName(variants.where("i >= 0").join(whole, "variant"))
        .where("earlier < place").select("high", "low", "earlier").distinct()
    )
    known = candidates.select(F.col("place").alias("earlier"), F.col("words").alias("earlier_words"))
    return (
        links.join(candidates.select("high", "low", "place", "words"), ["high", "low"]).join(known, "earlier")
        .where(_differ_by_one_word(F.col("words"), F.col("earlier_words"))).select("place", "earlier")
    )


def _near_copies(candidates: DataFrame) -> DataFrame:
    """Lines that go, each with a near copy that stays: ``high``, ``low``, ``earlier`` (a place).

    A line that stays although the earliest of its group goes may be near others of that group, so
    such lines are compared again among themselves, until none is left.
    """
    gone, open_lines = None, candidates
    while gone is None or not open_lines.isEmpty():
        links = stored(_near_links(open_lines), "near-links")
        found = _kept_near_copies(links)
        gone = found if gone is None else gone.unionByName(found)
        left = stored(links.select("place").distinct().join(found, "place", "left_anti"), "open-lines")
        open_lines = candidates.join(left, "place", "left_semi")
    return candidates.select("high", "low", "place").join(gone, "place").drop("place")


def repeated_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to remove: ``doc``, ``line_no`` (from 0) and the ``earlier`` line each repeats.

    In order of document id and line number, a line goes if one that stays is equal or differs in
    one word inserted, deleted or replaced. Lines of fewer than ``min_words`` words go only if equal; blank
    lines stay. Words are separated by single spaces. Rows that repeat an id tie: their equal lines
    stand at the same place, so they keep or lose them together. Null texts have no lines.

    Only lines that share half their words, in place, with another line are turned into variants.
    """
    lines = stored(
        _lines(docs, id_col, text_col).withColumn("n", _count(F.col("line"), " ") + 1)
        .select("high", "low", "place", "n", _half_keys("line", "n").alias("halves")),
        "lines",
    )
    distinct = stored(
        lines.groupBy("high", "low").agg(F.min("place").alias("first"), F.count("*").alias("copies"), F.max("n").alias("n")),
        "distinct-lines",
    )
    halves = lines.where(F.col("n") >= min_words).select("high", F.explode("halves").alias("half"))
    shared = stored(
        halves.groupBy("half").agg(F.min("high").alias("least"), F.max("high").alias("most"))
        .where("least != most").select("half"),
        "shared-halves",
    )
    sharing = stored(
        _maybe_among(halves, shared, "half").join(shared, "half", "left_semi").select("high").distinct(), "lines-sharing-halves"
    )
    chosen = stored(
        distinct.where(F.col("n") >= min_words).select("high", F.col("first").alias("place")).join(sharing, "high", "left_semi"),
        "candidates",
    )
    candidates = stored(
        _maybe_among(_lines(docs, id_col, text_col).drop("low"), chosen, "high", "place", bits=_BITS_PER_LINE)
        .join(chosen, ["high", "place"], "left_semi").dropDuplicates(["high", "place"])
        .select("high", F.xxhash64(F.lit(1), "line").alias("low"), "place", F.split("line", " ").alias("words")),
        "candidate-lines",
    )
    near = stored(_near_copies(candidates), "near-copies")
    removed = stored(
        distinct.join(near, ["high", "low"], "left").where("copies > 1 or earlier is not null").select("high", "low", "first", "earlier"),
        "removed",
    )
    return (
        _maybe_among(lines.select("high", "low", "place"), removed, "high", "low").join(removed, ["high", "low"])
        .where("earlier is not null or place > first")
        .select("place.doc", "place.line_no", F.coalesce("earlier", "first").alias("earlier"))
    )


def line_report(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document id: ``n_lines``, ``n_removed`` and ``removed_lines``, their numbers in order."""
    removed = repeated.groupBy("doc").agg(F.array_sort(F.collect_set("line_no")).alias("removed_lines"))
    sizes = docs.select(F.col(id_col), F.coalesce(_count(F.col(text_col), "\n") + 1, F.lit(0)).alias("n_lines"))
    return sizes.join(removed, sizes[id_col].eqNullSafe(removed["doc"]), "left").select(
        id_col, "n_lines", F.greatest(F.size("removed_lines"), F.lit(0)).alias("n_removed"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )


def remove_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without their repeated lines. A document that loses all lines keeps an empty text."""
    removed = repeated.groupBy(F.col("doc").alias("removed_doc")).agg(F.collect_set("line_no").alias("removed_lines"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed_lines", i))
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns]
    return rows.join(removed, F.col("id").eqNullSafe(F.col("removed_doc")), "left").select(*columns)
