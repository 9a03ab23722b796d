"""Removes lines that repeat, exactly or nearly, across a corpus; built-in functions only.

Lines are compared in normal form: letters and digits in lower case, single spaces.  Each
distinct line gets a SimHash, whose bits are votes of its words.  Near lines differ in few
bits, so at least one of its blocks is likely to be equal in both.  Lines that share a
block are put in the order of another part of the hash, and each is compared with those just
before it.  Candidates are verified by edit distance.

The hashes join most near lines at little cost.  An exact search then finds the links between
the groups that they leave: near lines have a run of words or characters in common, because
their few edits can not touch all runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components, saved
from seatwise.llm.key_marks import holding, marked

#: Hashes of a word, of 63 bits each; a SimHash has as many.
HASHES, BITS = 2, 63
#: Blocks of each hash, and their width.  Near lines of a real corpus differ in 8 % of the bits on average, and
#: short lines with one changed character in up to 20 %; a narrow block is likely to be equal in both.
BLOCKS, WIDTH = 6, 10
#: Lines of one block are compared with so many before them.
NEIGHBOURS = 3
#: Candidates differ in at most this many bits of all hashes; unrelated lines differ in 50 on average.
MOST_BITS = 28
#: Lines of fewer words are hashed by pairs of characters and compared by characters.
FEW_WORDS = 12
#: Votes are counted in seven lanes of nine bits to a number.  On lines with more words, a share of them votes.
LANE, LANES, VOTES = 9, sum(1 << at for at in range(0, BITS, 9)), 128
#: Lines compared by characters are cut into segments up to this length; longer ones have runs of characters.
SEGMENTED = 60
#: Short hashes with the same character.
SHADES = 348
#: The most common runs are known by bits of a small table; they are used last.
COMMON, COMMON_BITS = 4096, 1 << 17
#: Keys are searched in so many parts, so that those of one part alone are on disk at a time.
PARTS = 4
#: What is known of a line beside each of its keys.
MEMBER = ["node", "component", "size", "counts0", "counts1", "side"]


def normal_form(line: Column) -> Column:
    """The letters and digits of a line in lower case, other runs of characters as one space."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def _written(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "written"))


def _once(column: Column) -> Column:
    """Exploding a one-element array computes a column once for all its uses."""
    return F.explode(F.array(column))


def _normal(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line``, ``normal`` and its hash ``node`` of all lines with a letter or digit."""
    normal = _once(normal_form(F.col("written"))).alias("normal")
    return _written(docs).select("doc_id", "line", normal).where("normal <> ''").withColumn("node", F.xxhash64("normal"))


def _short_hash(item: Column) -> Column:
    """A number of 15 bits; divided by ``SHADES`` it tells one of 94 characters for the item."""
    return (F.pmod(F.xxhash64(item), F.lit(94)) * SHADES + F.pmod(F.xxhash64(item, F.lit(1)), F.lit(SHADES))).cast("smallint")


def _lines(docs: DataFrame) -> DataFrame:
    """Distinct lines: ``node``, a short hash of each word in ``codes``, and the ``normal`` form if it has few words.

    Lines of more words are compared by words alone, so two bytes for each are all that is kept of them.
    """
    codes = _once(F.transform(F.split("normal", " "), _short_hash)).alias("codes")
    return (
        _normal(docs).select("node", "normal", codes)
        .select("node", "codes", F.when(F.size("codes") <= 2 * FEW_WORDS, F.col("normal")).alias("normal"))
        .dropDuplicates(["node"])
    )


def _features() -> Column:
    """One or two sets of features: lines around ``FEW_WORDS`` have both, to meet near lines on either side.

    A feature is a short hash of a word, or of two neighbouring characters.
    """
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("normal") - 1, F.lit(1))), lambda i: _short_hash(F.substring("normal", i, F.lit(2))))
    size = F.size("codes")
    return F.array_compact(F.array(
        F.when(size >= FEW_WORDS - 1, F.struct(F.lit(0).alias("kind"), F.array_distinct("codes").alias("items"))),
        F.when(size <= FEW_WORDS + 1, F.struct(F.lit(1).alias("kind"), F.array_distinct(pairs).alias("items")))))


def line_hashes(lines: DataFrame) -> DataFrame:
    """The SimHash ``h0``, ``h1``, ... of each distinct line, with its ``node`` and ``kind``."""
    # A hash, not the place, decides which words of a long line vote, so near lines agree on it.
    thin = F.expr(f"shiftleft(1L, cast(ceil(log2(greatest(size(set.items) / {VOTES}, 1))) AS int)) - 1").alias("thin")
    keys = ["node", "kind"]
    votes = (
        lines.select("node", F.explode(_features()).alias("set"))
        .select("node", "set.kind", thin, F.explode("set.items").alias("item"))
        .select(*keys, "thin", *[F.xxhash64("item", F.lit(j)).alias(f"w{j}") for j in range(HASHES)])
        .where("(w0 & thin) = 0")
        .groupBy(*keys).agg(
            F.count("*").alias("n"),
            *[F.expr(f"sum(shiftright(w{j}, {s + 1}) & {LANES}L)").alias(f"v{j}_{s}") for j in range(HASHES) for s in range(LANE)])
    )
    # Adding this to all lanes at once sets the highest bit of those with more than half of the votes.
    majority = F.expr(f"({(1 << LANE - 1) - 1} - n div 2) * {LANES}L")

    def won(vote: str) -> Column:
        return F.shiftright(F.col(vote) + majority, LANE - 1).bitwiseAND(F.lit(LANES).cast("bigint"))

    hashes = [
        reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft(won(f"v{j}_{s}"), s) for s in range(LANE)]).alias(f"h{j}")
        for j in range(HASHES)
    ]
    return votes.select(*keys, *hashes)


def _beside(hashes: DataFrame, j: int) -> DataFrame:
    """Pairs ``(a, b)`` of lines that share a block of hash ``j`` and differ in few bits of all hashes."""
    names = [f"h{k}" for k in range(HASHES)]
    value = F.expr(f"shiftright(h{j}, part * {WIDTH}) & {(1 << WIDTH) - 1}")
    parts = F.explode(F.array(*[F.lit(b) for b in range(BLOCKS)])).alias("part")
    block = ["kind", "part", value]
    members = hashes.select("node", "kind", *names, parts).repartition(*block)  # the block itself need not move
    order = Window.partitionBy(*block).orderBy(f"h{(j + 1) % HASHES}", "node")
    before = range(1, NEIGHBOURS + 1)
    beside = members.select("node", *names, *[F.lag(F.struct("node", *names), k).over(order).alias(f"o{k}") for k in before])

    def near(k: int) -> Column:
        bits = reduce(lambda x, y: x + y, [F.bit_count(F.col(h).bitwiseXOR(F.col(f"o{k}.{h}"))) for h in names])
        return F.when(bits <= MOST_BITS, F.col(f"o{k}.node"))

    return (
        beside.where(reduce(lambda x, y: x | y, [near(k).isNotNull() for k in before]))
        .select("node", F.explode(F.array(*[near(k) for k in before])).alias("other")).where("node <> other")
        .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    )


def _candidates(hashes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of lines that share a block and differ in few bits; a few for each line and block.

    Each hash is searched on its own, so the rows of one hash alone are on disk at a time.
    """
    return reduce(DataFrame.unionByName, [saved(_beside(hashes, j)) for j in range(HASHES)]).distinct()


def _near(lines: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose lines are near by edit distance."""
    ends = saved(pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct())
    # A long line is compared as a text with one character for each word.
    code = F.array_join(F.transform("codes", lambda c: F.chr(33 + F.floor(c / SHADES))), "")
    texts = saved(
        holding(lines, "node", ends)
        .select("node", F.col("normal").alias("text"), code.alias("code")))
    left, right = (texts.select(*[F.col(c).alias(f"{side}_{c}") for c in texts.columns]) for side in "ab")
    by_words = f"length(a_code) >= {FEW_WORDS} and length(b_code) >= {FEW_WORDS} or a_text is null or b_text is null"
    compared = pairs.join(left, F.col("a") == F.col("a_node")).join(right, F.col("b") == F.col("b_node")).select(
        "a", "b", *[F.expr(f"if({by_words}, {s}_code, {s}_text)").alias(s + "_form") for s in "ab"])
    most = f"cast(greatest(length(a_form), length(b_form)) * {100 - percent} div 100 AS int)"
    return compared.where(f"levenshtein(a_form, b_form, {most}) >= 0").select("a", "b")


def _counted(lines: DataFrame, letters: str) -> DataFrame:
    """``lines`` with ``counts0`` and ``counts1``: how often each of 32 characters occurs in the text ``letters``.

    A count is four bits of which one changes when it grows by one, so lines whose counts
    differ in many bits need as many changes to become equal.
    """
    def count(k: int) -> str:
        times = f"(octet_length(letters) - octet_length(replace(letters, '{chr(48 + k)}', ''))) & 7"
        return f"shiftleft(shiftright({0x8CEF7310}L, 4 * ({times})) & 15, {k % 16 * 4})"

    return lines.withColumn("letters", _once(F.expr(letters))).selectExpr(
        *lines.columns, *[" | ".join(count(16 * half + k) for k in range(16)) + f" AS counts{half}" for half in (0, 1)])


#: Words, and pairs of neighbouring characters, as one of 32 characters each.
WORD_LETTERS = f"array_join(transform(codes, c -> chr(48 + (c div {SHADES}) % 32)), '')"
PAIR_LETTERS = ("array_join(transform(sequence(1, greatest(length(normal) - 1, 1)), "
                "i -> chr(48 + (xxhash64(substring(normal, i, 2)) & 31))), '')")


def _runs(lines: DataFrame, percent: int) -> DataFrame:
    """All hashed ``runs`` of neighbouring words (side 0) or characters (side 3 or 4) of each line, with its ``size``.

    Side 4 has lines that are compared by characters only with those of side 3, which have fewer words.
    ``per_edit`` is the number of runs that one edit can touch.  It is small enough for
    near lines to have an untouched one.
    """
    most = max(1, 80 // max(1, 100 - percent))
    q, c = min(3, most), min(8, most)
    run = ", ".join(f"get(codes, i + {k})" for k in range(q))
    by_words = _counted(lines.where(F.size("codes") >= FEW_WORDS), WORD_LETTERS).selectExpr(
        "node", "component", "size(codes) AS size", "counts0", "counts1", "0 AS side", f"{q} AS per_edit", f"transform(sequence(0, size(codes) - {q}), i -> xxhash64({run})) AS runs")
    by_characters = _counted(
        lines.where((F.size("codes") <= FEW_WORDS + 1) & (F.length("normal") > SEGMENTED * percent // 100 - 1)), PAIR_LETTERS)
    return by_words.unionByName(by_characters.selectExpr(
        "node", "component", "length(normal) AS size", "counts0", "counts1", f"if(size(codes) < {FEW_WORDS}, 3, 4) AS side", f"{c} AS per_edit",
        f"transform(sequence(1, greatest(length(normal) - {c - 1}, 1)), i -> xxhash64(substring(normal, i, {c}))) AS runs"))


def _run_keys(lines: DataFrame, percent: int) -> DataFrame:
    """The first runs of each line, as ``keys``, in one order for all lines: near lines have one in common.

    Edits touch at most ``per_edit`` runs each, so one more than they can touch are enough.  Any order is
    right.  Runs that are common among some of the lines come last, to have few lines for each key.
    """
    runs = _runs(lines, percent)
    some = _runs(lines.where("node & 63 = 0"), percent)
    place = f"key & {COMMON_BITS - 1}"
    common = (
        some.select(F.explode(F.array_distinct("runs")).alias("key")).selectExpr(f"{place} AS place", "key")
        .groupBy("key", "place").count().where("count > 3").orderBy(F.desc("count"), "key").limit(COMMON).collect()
    )
    bits = [0] * (COMMON_BITS // 64)
    for row in common:
        bits[row.place // 64] |= 1 << row.place % 64
    table = F.lit([word - (1 << 64) if word >> 63 else word for word in bits]).cast("array<bigint>")

    def ranked(run: Column) -> Column:
        at = run.bitwiseAND(F.lit(COMMON_BITS - 1).cast("bigint")).cast("int")
        is_common = F.getbit(F.get(table, F.shiftright(at, 6)), at.bitwiseAND(F.lit(63))).cast("bigint")
        return F.shiftright(run, 2).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.shiftleft(is_common, 62))

    first = F.expr(f"cast(per_edit * (size * {100 - percent} div {percent}) + 1 AS int)")
    keys = F.slice(F.sort_array(F.array_distinct(F.transform("runs", ranked))), 1, first)
    return runs.select(*MEMBER, keys.alias("keys"))


def _grouped(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """``lines`` with their ``component``: a line in none of ``groups`` is its own, and mostly stays where it is."""
    seen = marked(lines, F.col("node"), groups.select("node"))
    inside = seen.where("_marked").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return seen.where("not _marked").withColumn("component", F.col("node")).unionByName(inside).drop("_marked")


def _segment_keys(lines: DataFrame, percent: int) -> DataFrame:
    """Segments of short lines: a line is cut into one more than it may have edits, so one is whole in a near line.

    Side 1 has the segments of each line, side 2 the parts of each line that may be a segment of one
    as long or longer.  With ``i`` segments before it, a segment has moved by at most ``i`` characters if the
    edits before it are few, and otherwise those after it are few.
    Of the many parts only those that can equal a segment are kept.
    """
    edits = f"cast(longer * {100 - percent} div 100 AS int)"
    short = saved(
        _counted(lines.where((F.size("codes") <= FEW_WORDS + 1) & (F.length("normal") <= SEGMENTED)), PAIR_LETTERS)
        .selectExpr("node", "component", "normal", "length(normal) AS size", "counts0", "counts1"))
    cut = (
        short.selectExpr("*", f"explode(sequence(size, cast(size * 100 div {percent} AS int) + 1)) AS longer")
        .selectExpr("*", f"{edits} AS edits").where("edits > 0 and longer - size <= edits")
        .selectExpr("*", "explode(sequence(0, edits)) AS i")
        .selectExpr("*", "cast(i * longer div (edits + 1) AS int) AS start", "cast((i + 1) * longer div (edits + 1) AS int) AS end")
    )
    own = saved(cut.where("longer = size").selectExpr(
        *MEMBER[:-1], "1 AS side", "xxhash64(size, i, substring(normal, start + 1, end - start)) AS key"))
    moved = cut.selectExpr(
        "*", "greatest(0, start - i, start - (longer - size) - (edits - i)) AS low",
        "least(size - (end - start), start + i, start - (longer - size) + (edits - i)) AS high"
    ).where("low <= high").selectExpr("*", "explode(sequence(low, greatest(low, high))) AS at")
    parts = moved.selectExpr(
        *MEMBER[:-1], "2 AS side", "xxhash64(longer, i, substring(normal, at + 1, end - start)) AS key")
    return saved(own.unionByName(marked(parts, F.col("key"), own.select("key")).where("_marked").drop("_marked")))


def _with_common_key(keys: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of lines of different groups that have a key in common and may be near.

    An edit changes the counts of at most two words, or of four pairs of characters, by one.  Lines whose
    counts differ by more than the allowed edits can change are not near, and are left out at once: most
    common keys are chance, and their pairs grow with the square of the lines.
    """
    # Most lines with a common key are in one group by now; their keys need not move again.
    shared = saved(keys.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low <> high").select("key"))
    members = saved(holding(keys, "key", shared))
    a, b = members.alias("a"), members.alias("b")
    other = "a.side = b.side and a.side in (0, 3) and a.node < b.node or a.side = 3 and b.side = 4 or a.side = 1 and b.side = 2"
    edits = f"greatest(a.size, b.size) * {100 - percent} div 100"
    changed = "bit_count(a.counts0 ^ b.counts0) + bit_count(a.counts1 ^ b.counts1)"
    near = f"abs(a.size - b.size) <= {edits} and {changed} <= if(a.side = 0, 2, 4) * ({edits})"
    return (
        a.join(b, F.expr(f"a.key = b.key and a.component <> b.component and ({other}) and {near}"))
        .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
    )


def _between_groups(lines: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs ``(a, b)`` of lines that can be near and are not in one of ``groups`` yet."""
    lines = _grouped(lines, groups)
    runs = saved(_run_keys(lines, percent))
    keys = runs.select(*MEMBER, F.explode("keys").alias("key")).unionByName(_segment_keys(lines, percent))
    parts = [keys.where(f"key & {PARTS - 1} = {part}") for part in range(PARTS)]
    return reduce(DataFrame.unionByName, [saved(_with_common_key(part, percent)) for part in parts]).distinct()


def repeated_lines(docs: DataFrame, *, percent: int = 90) -> DataFrame:
    """``(doc_id, line)`` of every line to remove: all of a connected group but its first occurrence.

    Lines are numbered from 0 within a text.  Two lines are linked if their normal
    forms are equal, or if at least ``percent`` per cent of the longer one stays unedited.  Lines of ``FEW_WORDS`` words or more count edits in words,
    others in characters; a line of fewer is not compared with one of more than ``FEW_WORDS + 1``.  The first occurrence is the one with the smallest doc_id, then the
    smallest line number.  Lines without a letter or digit are never removed.

    Null texts and rows with a null doc_id have no lines.  Repeated rows are the same
    lines, so they are not removed for each other's sake.  A very long line is handled like any other.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    places = saved(_normal(docs).select("doc_id", "line", "node"))
    lines = saved(_lines(docs))
    links = saved(_near(lines, saved(_candidates(saved(line_hashes(lines)))), percent))
    rest = _near(lines, saved(_between_groups(lines, saved(connected_components(links)), percent)), percent)
    components = saved(connected_components(links.unionByName(rest)))
    named = places.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Stored first, so that the join below can split a component with very many lines.
    first = saved(named.groupBy("component").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.max(F.struct("doc_id", "line")).alias("last")).where("first <> last"))
    return named.join(first, "component").where(F.struct("doc_id", "line") != F.col("first")).select("doc_id", "line")


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with their repeated lines cut out of ``text``; all rows and other columns stay as they are.

    A text whose every line occurs before is left empty.  Options are those of ``repeated_lines``.
    """
    # Line numbers become bits, 64 to a number, so a text of very many lines is still cut in one pass.
    removed = saved(
        repeated_lines(docs, **options)
        .groupBy("doc_id", F.expr("line div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, line % 64))").alias("bits"))
        .groupBy(F.col("doc_id").alias("_removed_id"))
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"), F.max("word").alias("last"))
        .select("_removed_id", F.expr("transform(sequence(0L, last), w -> coalesce(words[w], 0L))").alias("_removed")))
    seen = marked(docs, docs["doc_id"].cast("bigint"), removed.select("_removed_id"))
    touched = seen.where("_marked").drop("_marked")
    touched = touched.join(removed, touched["doc_id"].cast("bigint") == F.col("_removed_id"), "left")
    kept = F.expr("filter(split(text, '\\n', -1), (l, i) -> coalesce(getbit(get(_removed, i div 64), i % 64), 0) = 0)")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return seen.where("not _marked").drop("_marked").unionByName(touched.withColumn("text", text).select(*docs.columns))
