"""Texts of STEP physical files cut into statements.

Stored model files arrive as one row per physical line. Lines are put together in blocks of
consecutive lines, and blocks are cut at each ';' outside strings and comments. What a block starts
inside of follows from the blocks before it. Each block is therefore summed up first, for every state
that it may start in; chaining these few numbers per file gives the true states, and then all blocks
are cut independently. No file's text is ever gathered into one task; only statements that cross the
edge of a block are put together afterwards.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eavlake.operators.joins import join_few
from eavlake.session import materialize

LINES_PER_BLOCK = 256
# What a text may continue, written as the shortest text that leads there: nothing, a string, a comment, or
# the first character of a comment's opening or closing mark.
STATES = ["", "'", "/*", "/", "/**"]
# A comment or a string may be open at the end of the text.
COMMENT = r"/\*(?:[^*]++|\*(?!/))*+(?:\*/|\z)"
# A statement with its ';', or what is left of a text.
STATEMENT = rf"(?:[^';/]++|'[^']*+(?:'|\z)|{COMMENT}|/)*+;?"
# What decides on the state and the ends of statements.
MARKS = re.compile(r"'[^']*'?|/\*.*?(?:\*/|\Z)|;|/\Z", re.S)


def pass_through(text: str, state: str) -> tuple[int, str]:
    """How many statements end in a text that starts in a state, and the state at its end."""
    marks = MARKS.findall(state + text)
    last = marks[-1] if marks else ""
    if last.startswith("/*"):
        closed = len(last) > 3 and last.endswith("*/")
        end = "" if closed else "/**" if len(last) > 2 and last.endswith("*") else "/*"
    elif last.startswith("'"):
        end = "" if len(last) > 1 and last.endswith("'") else "'"
    else:
        end = "/" if last == "/" else ""
    return marks.count(";"), end


def all_passes(text: str) -> list[tuple[int, str]]:
    """``pass_through`` for each of ``STATES``; texts without comment marks only need their quotes counted."""
    if not text or "/*" in text or "*/" in text or text[0] in "*/" or text[-1] in "*/":
        return [pass_through(text, state) for state in STATES]
    parts = text.split("'")
    ends = [sum(part.count(";") for part in parts[i::2]) for i in (0, 1)]
    outside, inside = (ends[0], "'" if len(parts) % 2 == 0 else ""), (ends[1], "" if len(parts) % 2 == 0 else "'")
    return [outside, inside, (0, "/*"), outside, (0, "/*")]


SUMS = T.StructType([T.StructField("ends", T.ArrayType(T.LongType())), T.StructField("states", T.ArrayType(T.StringType()))])


@F.pandas_udf(SUMS)
def block_sums(texts: pd.Series) -> pd.DataFrame:
    passes = [all_passes(text) for text in texts]
    return pd.DataFrame({"ends": [[n for n, _ in p] for p in passes], "states": [[s for _, s in p] for p in passes]})


def chain_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state in which each block of one file starts, and the number of its first statement."""
    blocks = blocks.sort_values("block")
    state, first, starts = "", 0, []
    for ends, states in zip(blocks["ends"], blocks["states"]):
        starts.append((state, first))
        at = STATES.index(state)
        state, first = states[at], first + ends[at]
    return blocks[["object_id", "block"]].assign(state=[s for s, _ in starts], first=[n for _, n in starts])


def statements(lines: DataFrame) -> DataFrame:
    """Statements of every file in order: object_id, no, text (with its ';', without comments).

    ``lines``: object_id, line_no, line; a line landed twice counts once. Lines are joined without separators.
    """
    texts = (lines.where(F.col("object_id").isNotNull())
             .groupBy("object_id", F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block"))
             .agg(F.array_sort(F.collect_set(F.struct("line_no", "line"))).alias("_lines"))
             .select("object_id", "block", F.translate(F.array_join("_lines.line", ""), "\r\n", "").alias("text")))
    blocks = materialize(texts.withColumn("_sums", block_sums("text")), "step_blocks")
    # Few bytes but many files: left to the size of the data, one task would chain them all.
    sums = blocks.select("object_id", "block", "_sums.*").repartition(lines.sparkSession.sparkContext.defaultParallelism, "object_id")
    starts = sums.groupBy("object_id").applyInPandas(
        chain_blocks, "object_id string, block bigint, state string, first bigint")
    # The rest of a block ends in a line break, so the last match is always the empty one behind it.
    found = F.regexp_extract_all(F.concat("state", "text", F.lit("\n")), F.lit(STATEMENT), 0)
    cut = join_few(blocks.select("object_id", "block", "text"), starts, ["object_id", "block"], "block").select(
        "object_id", "block", "first", "state", F.posexplode(F.slice(found, 1, F.size(found) - 1)).alias("_at", "_piece"))
    piece = F.when(F.col("_at") == 0, F.expr("substring(_piece, length(state) + 1)")).otherwise(F.col("_piece"))
    pieces = materialize(cut.select(
        "object_id", "block", (F.col("first") + F.col("_at")).alias("no"), F.translate(piece, "\n", "").alias("text"),
        ((F.col("_at") == 0) | F.col("_piece").endswith("\n")).alias("at_edge")), "step_statements")
    crossing = (pieces.where("at_edge").groupBy("object_id", "no")
                .agg(F.array_sort(F.collect_list(F.struct("block", "text"))).alias("_parts"))
                .select("object_id", "no", F.array_join("_parts.text", "").alias("text")))
    whole = pieces.where("NOT at_edge").select("object_id", "no", "text").unionByName(crossing)
    bare = F.regexp_replace("text", rf"('[^']*+')|{COMMENT}", "$1")
    return whole.withColumn("text", F.when(F.col("text").contains("/*"), bare).otherwise(F.col("text")))
