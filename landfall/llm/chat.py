"""Conversations as training tokens, with a mask of what the model learns to say.

A turn reads ``<|im_start|>role``, a line end, its text, ``<|im_end|>`` and a
line end. The two marks are reserved ids above the vocabulary, put between
segments that are encoded apart, so no text can produce them. In the formatted
text, where marks are strings, a ``<|`` inside a role or text gets a backslash
between its characters (and one more if it has some), which reading takes out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.staging import ship_package
from landfall.llm.tokens import word_encoder

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Text without any ``<|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _head(role: str) -> str:
    """The role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def _role(head: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))


def format_turns(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """``conv_id, turn_no, ids, loss_mask`` for every row of ``turns(conv_id, turn, role, text)``.

    The turns of a conversation, in the order of ``turn_no`` (from 1), are its
    tokens; they stay rows of their own, so that a conversation may be of any
    length. The mask is true for the text of assistant turns. Null roles and
    texts count as empty, and rows without a ``conv_id`` as one conversation.
    Rows that share a turn number are put in order by role and text. Other
    columns are not read. No rows give no rows.
    """
    ship_package(turns.sparkSession)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .select("conv_id", F.row_number().over(order).alias("turn_no"), "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        start, end = ([encoder.tokenizer.get_vocab_size() + k] for k in (0, 1))
        line_end = encoder.tokenizer.encode("\n", add_special_tokens=False).ids
        for batch in batches:
            roles = batch["role"].to_pylist()
            heads = encoder.encode(pa.array(list(map(_head, roles)), pa.string()))
            bodies = encoder.encode(pa.array(list(map(escape, batch["text"].to_pylist())), pa.string()))
            segments = [part for head, body in zip(heads, bodies) for part in (start, head, body, end, line_end)]
            if not segments:
                continue
            ends = np.cumsum([len(s) for s in segments])
            # One step up where learned text begins and one down where it ends: their running sum is the mask.
            learned = np.array([r == LEARNED_ROLE for r in roles])
            steps = np.zeros(ends[-1] + 1, np.int64)
            np.add.at(steps, ends[1::5][learned], 1)
            np.add.at(steps, ends[2::5][learned], -1)
            cuts = pa.array(np.append(0, ends[4::5]), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch["conv_id"], batch["turn_no"],
                pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(segments), pa.int32())),
                pa.ListArray.from_arrays(cuts, pa.array(np.cumsum(steps)[:-1] > 0))], ["conv_id", "turn_no", "ids", "loss_mask"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {kind}, turn_no int, ids array<int>, loss_mask array<boolean>")


def read_turn(ids: np.ndarray, mask: np.ndarray, tokenizer) -> tuple[str, str, str, int]:
    """Role, text, text under the mask, and length of the formatted text of one turn."""
    marks = np.flatnonzero(ids >= tokenizer.get_vocab_size())
    inside = tokenizer.decode(ids[marks[0] + 1:marks[1]].tolist(), skip_special_tokens=False)
    head, _, text = inside.partition("\n")
    learned = unescape(tokenizer.decode(ids[mask].tolist(), skip_special_tokens=False))
    return _role(head), unescape(text), learned, len(START) + len(inside) + len(END) + 1


def conversation_digests(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """What formatted turns say, one row per conversation.

    ``turns_sha256`` digests each turn's role and text, each with a line end;
    ``loss_chars`` and ``loss_sha256`` measure all text under the mask, and
    ``formatted_chars`` the formatted text. Turns are read as a sorted stream,
    so a long conversation takes no more memory than a short one.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_encoder(tokenizer_file).tokenizer
        done, conv = [], None

        def close() -> None:
            if conv:
                conv_id, n, turns, chars, loss, length = conv
                done.append((conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), length))

        for batch in batches:
            for conv_id, turn_no, ids, mask in batch.itertuples(index=False):
                if turn_no == 1:
                    close()
                    conv = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learned, length = read_turn(np.asarray(ids), np.asarray(mask, bool), tokenizer)
                conv[2].update(f"{role}\n{text}\n".encode())
                conv[4].update(learned.encode())
                conv[1], conv[3], conv[5] = conv[1] + 1, conv[3] + len(learned), conv[5] + length
            yield pd.DataFrame(done, columns=columns)
            done.clear()
        close()
        yield pd.DataFrame(done, columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no").mapInPandas(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
