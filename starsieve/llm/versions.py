"""Fingerprints of texts that tell which paragraphs two versions differ in: invertible Bloom lookup tables.

A text is cut into short paragraphs: lines, of which long ones end after some eight words, so that texts
of a few sentences can be told apart, too. Each distinct
paragraph's 64-bit digest goes into three cells of a table; a cell holds the number of digests in it,
their exclusive or, and that of their check sums. Subtracting two tables cell by cell leaves the
digests that only one text has. A cell with a single digest gives it away; taking it out of its other
cells uncovers more, until the table is empty. If it doesn't empty, both texts get larger tables.
Everything is built from Spark's own functions.

A null text counts as empty. Texts with the same set of paragraphs have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# About eight words, up to the end of a word or a full-width mark.
PARAGRAPH = r"[^\n]{1,48}[^\n\s。，！？；]*[ \t。，！？；]*"
WIDTH = 8  # cells in each third of the smallest table
ROUNDS = 20


def digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _check(digest: Column) -> Column:
    return F.hash(digest)


def _place(digest: Column, third: int, width: Column) -> Column:
    """A digest's cell in one third of a table; each third goes by other bits."""
    return F.pmod(F.shiftrightunsigned(digest, 21 * third), width)


def _cells(items: Column, digest: Callable[[Column], Column], width: Column, numbers: Column, empty: Callable[[Column], Column], cell: Callable[[Column, Column], Column]) -> Column:
    """The cells with these rising numbers, in a table of three thirds that lie one after the other.

    cell(items in it, its index) gives one that holds items, empty(index) one without. Items are put in order
    by the cell that they fall into, behind a border for each cell, so that every item is looked at only in
    its own cells. A mark is the cell's number and, in the lower half, the item's position from 1, or 0 for a border.
    """
    low = F.lit((1 << 32) - 1)
    marks = lambda third: F.transform(items, lambda x, i: F.shiftleft(_place(digest(x), third, width) + width * third, 32) + i + 1)
    ordered = F.sort_array(F.concat(*map(marks, range(3)), F.transform(numbers, lambda at: F.shiftleft(at, 32))))

    def between(ordered: Column, borders: Column) -> Column:
        def one(_: Column, at: Column) -> Column:
            start, stop = F.get(borders, at), F.get(borders, at + 1)
            held = F.transform(F.slice(ordered, start + 2, stop - start - 1), lambda m: F.get(items, m.bitwiseAND(low).cast("int") - 1))
            return F.when(stop == start + 1, empty(at)).otherwise(_let(held, lambda held: cell(held, at)))

        return F.transform(numbers, one)

    borders = lambda ordered: F.concat(F.array_compact(F.transform(ordered, lambda m, at: F.when(m.bitwiseAND(low) == 0, at))), F.array(F.size(ordered)))
    return _let(ordered, lambda ordered: _let(borders(ordered), lambda borders: between(ordered, borders)))


def _sum(items: Column, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0), lambda a, x: a + of(x))


def _xor(items: Column, of: Callable[[Column], Column], zero: Column) -> Column:
    return F.aggregate(items, zero, lambda a, x: a.bitwiseXOR(of(x)))


def _cell(n: Column, key: Column, check: Column) -> Column:
    return F.struct(n.alias("n"), key.alias("key"), check.alias("check"))


def table(digests: Column, width: Column) -> Column:
    """The lookup table of an array of digests."""
    nothing = _cell(F.lit(0), F.lit(0).cast("long"), F.lit(0))
    taken = lambda held, _: _cell(F.size(held), _xor(held, lambda d: d, F.lit(0).cast("long")), _xor(held, _check, F.lit(0)))
    return _cells(digests, lambda d: d, width, F.sequence(F.lit(0).cast("long"), width * 3 - 1), lambda _: nothing, taken)


def _less(a: Column, b: Column) -> Column:
    return _cell(a["n"] - b["n"], a["key"].bitwiseXOR(b["key"]), a["check"].bitwiseXOR(b["check"]))


def peeled(difference: Column, width: Column) -> Column:
    """The digests in a difference of two tables as (key, n), n being -1 for the second's; null if some stay hidden.

    Only cells that still hold something are kept from round to round.
    """
    single = lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["key"]))
    filled = lambda cells: F.filter(cells, lambda c: (c["key"] != 0) | (c["n"] != 0) | (c["check"] != 0))
    numbered = lambda at, c: F.struct(at.cast("long").alias("at"), c["n"].alias("n"), c["key"].alias("key"), c["check"].alias("check"))
    # Distinct numbers are found by hashing, distinct structs by comparing all with all.
    keys = lambda some, n: F.array_distinct(F.transform(F.filter(some, lambda c: c["n"] == n), lambda c: c["key"]))
    signed = lambda some, n: F.transform(keys(some, n), lambda key: F.struct(key.alias("key"), F.lit(n).alias("n")))

    def strip(state: Column, _: Column) -> Column:
        cells = state["cells"]
        lone = _let(F.filter(cells, single), lambda some: F.concat(signed(some, 1), signed(some, -1)))
        rest = lambda held, at: _let(
            F.get(cells, at),
            lambda c: F.struct(
                c["at"].alias("at"),
                (c["n"] - _sum(held, lambda x: x["n"])).alias("n"),
                _xor(held, lambda x: x["key"], c["key"]).alias("key"),
                _xor(held, lambda x: _check(x["key"]), c["check"]).alias("check"),
            ),
        )
        left = lambda lone: filled(_cells(lone, lambda x: x["key"], width, F.transform(cells, lambda c: c["at"]), lambda at: F.get(cells, at), rest))
        next_state = lambda lone: F.struct(
            F.when(F.size(lone) == 0, cells).otherwise(left(lone)).alias("cells"),
            F.concat(state["found"], lone).alias("found"),
            (F.size(lone) > 0).alias("more"),
        )
        return F.when(state["more"], _let(lone, next_state)).otherwise(state)

    start = F.struct(
        filled(F.transform(difference, lambda c, at: numbered(at, c))).alias("cells"),
        F.array().cast("array<struct<key:bigint,n:int>>").alias("found"),
        F.lit(True).alias("more"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, strip, lambda s: F.when(F.size(s["cells"]) == 0, s["found"]))


def _subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, _less)


def likeness(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """Shared among all paragraphs, by the tables of two arrays of digests.

    The counts in the smallest tables tell about how many digests differ, and so how large the next
    tables should be. If these don't empty, larger ones follow that have room for all digests of both.
    That the last of them doesn't empty either is next to impossible; the estimate would stand then.
    """
    total = F.size(a) + F.size(b)
    share = lambda n: _let(n, lambda n: F.when(n.isNotNull(), F.greatest(F.lit(0.0), (total - n) / F.greatest(total + n, F.lit(1)))))
    width = F.lit(WIDTH).cast("long")
    more = lambda size: peeled(_subtract(table(a, size), table(b, size)), size)

    def by(difference: Column) -> Column:
        squares = _sum(difference, lambda c: c["n"] * c["n"]) / 3
        estimate = (squares * WIDTH - F.pow(F.size(a) - F.size(b), F.lit(2))) / (WIDTH - 1)
        tries = lambda differ: [_let((F.ceil(F.greatest(n, F.lit(8.0)) * x / 3) + 2).cast("long"), more) for n, x in ((F.least(differ, total), 2), (total, 3), (total, 7))]
        larger = lambda differ: share(F.size(F.coalesce(*tries(differ))))
        smallest = lambda differ: F.when(differ <= 3 * WIDTH, share(F.size(peeled(difference, width))))
        return _let(estimate, lambda differ: F.coalesce(smallest(differ), larger(differ), share(differ)))

    return F.when(a == b, 1.0).otherwise(_let(_subtract(table_a, table_b), by))


def written(cells: Column) -> Column:
    """A table as text: count, key and check sum of each cell in hexadecimal digits; empty cells are a dot."""
    cell = lambda c: F.when(c["n"] == 0, ".").otherwise(F.concat(F.hex(c["n"]), F.lit(":"), F.hex(c["key"]), F.lit(":"), F.hex(c["check"])))
    return F.array_join(F.transform(cells, cell), " ")


def with_next(docs: DataFrame, columns: list[str], rows_per_group: int = 500, most_groups: int = 20_000) -> DataFrame:
    """Add next_<column>: the values of the next row by falling doc_id; the last is followed by the first.

    The keys are cut into ranges at keys of the table itself. The row at a cut also goes to the range
    above, whose last row it follows; so the rows are sorted in parallel and shuffled once.
    """
    size = docs.agg(F.count("doc_id").alias("n"), F.max("doc_id").alias("last")).first()
    groups = min(max(1, size["n"] // rows_per_group), most_groups)
    shares = [k / groups for k in range(1, groups)]
    found = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * groups)).alias("cuts")).first()["cuts"] if shares else []
    cuts = [c for c in sorted(set(found)) if c < size["last"]]
    bounds = F.lit(cuts) if cuts else F.array().cast("array<bigint>")
    # The number of cuts below a key, by halving.
    step = lambda low, s: F.when((low + s <= len(cuts)) & (F.get(bounds, low + s - 1) < F.col("doc_id")), low + s).otherwise(low)
    group = F.aggregate(F.lit([1 << k for k in range(len(cuts).bit_length(), -1, -1)]), F.lit(0), step)
    spot = lambda group, extra: F.struct(group.alias("group"), F.lit(extra).alias("extra"))
    spots = F.array_compact(F.array(spot(F.col("_group"), False), F.when(F.get(bounds, F.col("_group")) == F.col("doc_id"), spot(F.col("_group") + 1, True)), F.when(F.col("doc_id") == F.lit(size["last"]), spot(F.lit(0), True))))
    placed = docs.withColumn("_group", group).withColumn("_spot", F.explode(spots))
    order = Window.partitionBy("_spot.group").orderBy("_spot.extra", F.desc_nulls_last("doc_id"))
    return placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("not _spot.extra").drop("_group", "_spot")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version, whose last third is the start of the next text.

    docs needs doc_id and text. The next text is that of the next lower doc_id, after the last that of
    the first. near_edited and near_next say how alike the text is to either by their fingerprints.
    """
    width = F.lit(WIDTH).cast("long")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("own", digests(F.col("text")))
    rows = with_next(rows, ["text", "own"]).fillna("", ["next_text"])
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    rows = rows.select("doc_id", "own", F.coalesce("next_own", F.array().cast("array<bigint>")).alias("next_own"), n.cast("long").alias("n_chars"), edited.alias("edited"))
    rows = rows.withColumn("changed", digests(F.col("edited")))
    rows = rows.withColumns({"a": table(F.col("own"), width), "b": table(F.col("changed"), width), "c": table(F.col("next_own"), width)})
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written(F.col("a")).alias("fingerprint"),
        written(F.col("b")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed"), F.col("a"), F.col("b")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own"), F.col("a"), F.col("c")).alias("near_next"),
    )
