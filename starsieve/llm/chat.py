r"""Format conversations as training windows with a loss mask, and read them back.

A turn is written as ``<|turn|>role``, a line break, its text and ``<|end|>``. Control strings inside
roles and texts get a backslash after their first character, and backslashes are doubled, so that no
text can open or close a turn and every text can be restored.

Prefix sums of the turns' tokens cut a conversation into windows at turn borders. Each later window
starts with the system turn and the last turns before it; these are repeated for context only. The
loss mask covers each assistant text exactly once, in the window where it is new.

Turns are ordered by turn, role and text; repeated rows are turns of their own. A null text or role
counts as empty, and a null conversation as one of its own. Everything is built from Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|turn|>", "<|end|>"
CONTROL = r"(<(?=\||/?s>)|\[(?=/?INST\]))"
MARKS = 12  # tokens that a turn's marks may take
TURN = r"(?s)<\|turn\|>(.*?)<\|end\|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def estimated_tokens(text: Column) -> Column:
    """A careful guess: four unaccented letters or spaces make a token, and so does every other byte."""
    plain = F.length(F.regexp_replace(text, "[^A-Za-z ]", ""))
    return F.ceil(plain / 4) + F.octet_length(text) - plain


def windows(turns: DataFrame, budget: int = 2048, history: int = 2, tokens: str | None = None) -> DataFrame:
    """(conv_id, window, formatted, repeated, loss) of turns (conv_id, turn, role, text).

    ``repeated`` is the number of turns at the start that stand for context, ``loss`` an array of
    (start, length) of the characters to learn from. ``tokens`` names a column with each text's number of
    tokens; without it, they are estimated. A window holds at most ``budget`` tokens, context and marks
    included, unless a single new turn has more; then only the system turn stands with it. The system turn
    is repeated in every window unless it takes over three quarters of the budget and doesn't fit, and so are up to ``history`` turns after it.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.coalesce(F.col(tokens), F.lit(0)) if tokens else estimated_tokens(escaped(text))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), (size + estimated_tokens(escaped(role)) + MARKS).alias("tokens"))
    up_to = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"at": F.row_number().over(order), "sum": F.sum("tokens").over(up_to)})
    system = (F.col("role") == "system") & (F.col("at") == 1)
    whole = Window.partitionBy("conv_id")
    # New turns fill half of what the system turn leaves: a window ends where their sum passes a multiple of a quarter, and around longer turns.
    kept = F.coalesce(F.max(F.when(system & (F.col("tokens") <= budget * 3 // 4), F.col("tokens"))).over(whole), F.lit(0))
    rows = rows.withColumn("quarter", F.floor((budget - kept) / 4))
    rows = rows.withColumns({"span": F.floor((F.col("sum") - 1) / F.col("quarter")), "long": F.col("tokens") > F.col("quarter")})
    same = (F.lag("span").over(order) == F.col("span")) & ~F.lag("long").over(order) & ~F.col("long")
    rows = rows.withColumn("window", F.sum(F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1)).over(up_to).cast("int") - 1)
    own = Window.partitionBy("conv_id", "window")
    rows = rows.withColumns({"left": F.row_number().over(own.orderBy(F.desc("at"))), "last": F.max("window").over(whole)})
    again = F.when(system & (F.col("tokens") < budget) & (F.col("last") > 0), F.sequence(F.lit(1), F.col("last")))
    again = again.when(~system & (F.col("left") <= history) & ~F.col("long") & (F.col("window") < F.col("last")), F.array(F.col("window") + 1)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumns({"system": system, "in": F.explode(F.concat(F.array("window"), again))})
    held = Window.partitionBy("conv_id", "in")
    filled = lambda which: F.coalesce(F.sum(F.when(which, F.col("tokens"))).over(held), F.lit(0))
    fresh = F.col("in") == F.col("window")
    rows = rows.withColumns({"news": filled(fresh), "with_system": filled(fresh | F.col("system")), "all": filled(F.lit(True))})
    fits = F.when(F.col("system"), (F.col("with_system") <= budget) | (F.col("news") > budget)).otherwise(F.col("all") <= budget)
    rows = rows.where(fresh | fits)
    new = F.col("in") == F.col("window")
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit("\n"))
    rows = rows.select("conv_id", F.col("in").alias("window"), "at", new.alias("new"), (new & (F.col("role") == "assistant")).alias("learn"), head.alias("head"), escaped(F.col("text")).alias("body"))
    before = Window.partitionBy("conv_id", "window").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    rows = rows.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    turn = F.struct("at", F.concat("head", "body", F.lit(END)).alias("text"))
    span = F.when(F.col("learn"), F.struct(F.col("start").cast("int").alias("start"), F.length("body").alias("length")))
    return rows.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(turn)), lambda t: t["text"]), "").alias("formatted"),
        F.count_if(~F.col("new")).cast("int").alias("repeated"),
        F.array_sort(F.collect_list(span)).alias("loss"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold: turns, text under the loss mask, and their digests."""
    found = F.regexp_extract_all("formatted", F.lit(TURN), F.lit(1))
    fresh = F.slice(found, F.col("repeated") + 1, F.greatest(F.size(found) - F.col("repeated"), F.lit(0)))
    learned = F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    each = formatted.select("conv_id", "window", F.length("formatted").alias("chars"), F.transform(fresh, lambda t: F.concat(unescaped(t), F.lit("\n"))).alias("turns"), F.array_join(learned, "").alias("learned"))
    part = F.struct("window", F.size("turns").alias("n"), F.array_join("turns", "").alias("turns"), "learned")
    whole = each.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("parts"), F.sum("chars").alias("formatted_chars"))
    joined = lambda name: F.array_join(F.col(f"parts.{name}"), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return whole.select(
        "conv_id",
        F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["n"]).alias("n_turns"),
        digest(joined("turns")).alias("turns_sha256"),
        F.length(joined("learned")).cast("long").alias("loss_chars"),
        digest(joined("learned")).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
