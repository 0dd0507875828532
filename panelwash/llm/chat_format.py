"""Conversations as training texts: windows of a token budget with a loss mask.

Every turn is written between markers, ``<|im_start|>role``, a line break, the
text and ``<|im_end|>``. Running token counts cut a conversation at turns into
windows of about ``budget`` tokens. Each window opens with the system turn and
repeats the last turns of the window before it, up to ``history`` tokens. Only
assistant texts count for the loss, and each counts once: repeated turns are
masked.

A text may hold the markers itself. Between ``<`` and ``|`` it then gets one
backslash more than it had, which reading back takes away again. A role ends with
its line, so a line break in it is written as ``\\n`` and a backslash twice.

Running counts come from blocks of turns, so a conversation with very many
turns is spread over tasks. Turns are ordered by turn number, then role and
text. Defined results: a NULL text or role is empty; a turn longer than the
budget has a window of its own; only a system turn that opens the conversation
is retained; rows with a NULL conversation id form one conversation; repeated turns
all stay; an empty table has no windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwash.sources.tables import fresh_location, write_table

START, END = "<|im_start|>", "<|im_end|>\n"
BUDGET = 2048
HISTORY = 384
CHARS_PER_TOKEN = 4
# Turn numbers in one block of the running counts.
BLOCK_TURNS = 128


def escaped(text: Column) -> Column:
    """The text with its own ``<|`` made harmless."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def one_line(role: Column) -> Column:
    """The role without line breaks."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def many_lines(role: Column) -> Column:
    """Undo ``one_line``: what stands between doubled backslashes holds single ones only before an n."""
    parts = F.split(role, r"\\\\")
    return F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def _numbered(conversations: DataFrame) -> DataFrame:
    """Turns with their size in tokens, the tokens before them and those of the whole conversation."""
    role = F.coalesce("role", F.lit(""))
    turns = conversations.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        # Unlike a bare id, a struct equals another one that holds NULL, so windows and joins share one shuffle.
        F.struct("conv_id").alias("key"),
    ).withColumn("head", F.concat(F.lit(START), escaped(one_line(F.col("role"))), F.lit("\n"))).withColumn(
        "body", escaped(F.col("text"))).withColumn(
        "tokens", F.ceil((F.length("head") + F.length("body") + len(END)) / CHARS_PER_TOKEN)).withColumn(
        "block", F.struct(F.floor(F.col("turn") / BLOCK_TURNS)))
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("key", "block").agg(F.sum("tokens").alias("size")).select(
        "key", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"),
        F.sum("size").over(Window.partitionBy("key")).alias("total"))
    inside = Window.partitionBy("key", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    own = turns.withColumn("within", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).drop("text", "turn")
    return own.join(blocks, ["key", "block"]).withColumn(
        "before", F.col("base") + F.col("within")).drop("key", "base", "within", "block")


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (ascending), the ``text``, how many turns at
    its start are ``n_repeated``, and the ``loss`` stretches of the text (start, length)."""
    span = max(1, budget - history)
    turns = _numbered(conversations).withColumn("window", F.floor(F.col("before") / span))
    # A window holds few turns, each of which takes tokens.
    window = Window.partitionBy("conv_id", "window")
    turns = turns.withColumn("window_end", F.max(F.col("before") + F.col("tokens")).over(window))
    # Written once, since the windows, their openings and the list of later windows all read it.
    turns = write_table(turns, fresh_location(conversations.sparkSession, "numbered_turns"))
    opening = (F.col("role") == "system") & (F.col("before") == 0)
    repeated = (F.col("window_end") < F.col("total")) & (F.col("window_end") - F.col("before") <= history) & ~opening
    columns = ["conv_id", "window", "before", "role", "head", "body", "repeated"]
    placed = turns.withColumn("place", F.explode(F.when(repeated, F.array(
        F.struct("window", F.lit(False).alias("repeated")),
        F.struct(F.floor(F.col("window_end") / span).alias("window"), F.lit(True).alias("repeated")),
    )).otherwise(F.array(F.struct("window", F.lit(False).alias("repeated")))))).drop("window").select("*", "place.*").select(columns)

    first = turns.where(opening).drop("window")
    later = turns.where("window > 0").select(F.col("conv_id").alias("c"), "window").distinct()
    retained = later.join(first, first["conv_id"].eqNullSafe(later["c"])).withColumn("repeated", F.lit(True)).select(columns)

    so_far = window.orderBy("before").rowsBetween(Window.unboundedPreceding, -1)
    piece = F.concat("head", "body", F.lit(END))
    start = F.coalesce(F.sum(F.length(piece)).over(so_far), F.lit(0)) + F.length("head")
    target = (F.col("role") == "assistant") & ~F.col("repeated")
    pieces = placed.union(retained).select(
        "conv_id", "window", "repeated", F.struct("before", piece.alias("piece")).alias("piece"),
        F.when(target, F.struct(start.cast("int").alias("start"), F.length("body").alias("length"))).alias("loss"))
    return pieces.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("piece")), lambda p: p["piece"]), "").alias("text"),
        F.sum(F.col("repeated").cast("int")).cast("int").alias("n_repeated"),
        F.array_sort(F.collect_list("loss")).alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """The turns and the loss texts of each window, as its text and mask give them.

    ``turns`` holds (role, text) of the turns that the window does not repeat, in order."""
    turns = F.expr(f"""transform(
        slice(split(text, '<[|]im_end[|]>\\n'), n_repeated + 1, size(split(text, '<[|]im_end[|]>\\n')) - n_repeated - 1),
        t -> substring(t, {len(START) + 1}))""")
    return windows.select(
        "conv_id", "window", F.length("text").alias("n_chars"),
        F.transform(turns, lambda t: F.struct(
            many_lines(unescaped(F.substring_index(t, "\n", 1))).alias("role"),
            unescaped(F.substring(t, F.instr(t, "\n") + 1, F.length(t))).alias("text"))).alias("turns"),
        F.expr("transform(loss, s -> substring(text, s.start + 1, s.length))").alias("loss")).withColumn(
        "loss", F.transform("loss", unescaped))


def formatted_digest(conversations: DataFrame) -> DataFrame:
    """Per conversation what its formatted windows hold: turns, loss texts and characters.

    The digests cover a whole conversation, so each is joined into one text here;
    the windows themselves stay within their budget."""
    windows = read_back(format_conversations(conversations)).select(
        "conv_id", "n_chars", F.size("turns").alias("n_turns"),
        F.struct("window", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
                 .alias("turns"), F.array_join("loss", "").alias("loss")).alias("part"))
    whole = windows.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts"))
    whole = whole.withColumn("turns", F.array_join("parts.turns", "")).withColumn("loss", F.array_join("parts.loss", ""))
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.col("turns").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
