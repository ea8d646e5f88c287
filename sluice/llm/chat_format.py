"""Chat records of different layouts as one training text each.

The nested field names of a JSON record, without their values, make up its
fingerprint.  The fingerprint selects a mapping that says where the turns are.
Every record then becomes the same text: marked turns, and a mask over the
words of the assistant, from which alone a model should learn.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.shared import named

START, END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"

#: For each layout, the field with the list of turns and the names of role and text in it.
LISTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": ("messages", "role", "content"),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": ("conversations", "from", "value"),
}

#: For each layout, the role and the fields of every turn; several fields are joined by a blank line.
FIELDS = {
    "OBJECT<prompt, response>": (("user", "prompt"), ("assistant", "response")),
    "OBJECT<prompt, response, system>": (("system", "system"), ("user", "prompt"), ("assistant", "response")),
    "OBJECT<completion, prompt>": (("user", "prompt"), ("assistant", "completion")),
    "OBJECT<instruction, output>": (("user", "instruction"), ("assistant", "output")),
    "OBJECT<input, instruction, output>": (("user", "instruction", "input"), ("assistant", "output")),
}

#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(layout: str) -> str:
    return hashlib.sha256(layout.encode()).hexdigest()


def turns_of(record: Column) -> Column:
    """The turns of a parsed record by the mapping of its fingerprint; null when there is none."""
    layout = F.regexp_replace(F.schema_of_variant(record), r": [A-Z]+(\(\d+,\s?\d+\))?(?=[,>])", "")
    found = F.sha2(layout, 256)
    text = lambda path: F.coalesce(F.variant_get(record, f"$.{path}", "string"), F.lit(""))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for known, parts in FIELDS.items():
        fixed = F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *map(text, fields)).alias("text"))
                          for role, *fields in parts])
        turns = F.when(found == fingerprint(known), fixed).otherwise(turns)
    renamed = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    for known, (path, role, content) in LISTS.items():
        listed = F.variant_get(record, f"$.{path}", f"array<struct<`{role}`:string,`{content}`:string>>").cast(
            "array<struct<role:string,text:string>>")
        turns = F.when(found == fingerprint(known), F.transform(listed, lambda turn: F.struct(
            F.coalesce(renamed[turn["role"]], turn["role"], F.lit("")).alias("role"),
            F.coalesce(turn["text"], F.lit("")).alias("text")))).otherwise(turns)
    return turns


def escaped(text: Column) -> Column:
    r"""Put one more backslash between ``<`` and ``|``, so that a text never contains a marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(records: DataFrame, id_col: str = "id", record_col: str = "record") -> DataFrame:
    """Return ``id``, ``formatted`` and ``loss_mask`` for each JSON record.

    The mask lists the ``start`` and length (``bytes``) of what the assistant
    says, in UTF-8 bytes of ``formatted``.  Records of an unknown layout, null
    and malformed ones give an empty text.  Missing roles and texts are empty;
    line breaks in roles become blanks.  Rows that repeat id and record are
    returned once.
    """
    rows = records.select(named(id_col).alias("id"), named(record_col).alias("record")).withColumn(
        "version", F.xxhash64("record")).dropDuplicates(["id", "version"])
    turns = rows.select("id", "version", F.posexplode_outer(turns_of(F.try_parse_json("record"))).alias("nth", "turn"))
    role = F.regexp_replace("turn.role", "\n", " ")
    head, body = F.concat(F.lit(START), escaped(role), F.lit("\n")), escaped(F.col("turn.text"))
    before = Window.partitionBy("id", "version").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    pieces = turns.select("id", "version", "nth", role.alias("role"), head.alias("head"), body.alias("body"),
                          F.concat(head, body, F.lit(END)).alias("piece")).withColumn(
        "offset", F.coalesce(F.sum(F.octet_length("piece")).over(before), F.lit(0)))
    span = F.when(F.col("role") == ASSISTANT, F.struct((F.col("offset") + F.octet_length("head")).cast("int").alias("start"),
                                                       F.octet_length("body").alias("bytes")))
    whole = pieces.groupBy("id", "version").agg(
        F.sort_array(F.collect_list(F.when(F.col("nth").isNotNull(), F.struct("nth", "piece")))).alias("pieces"),
        F.sort_array(F.collect_list(span)).alias("loss_mask"))
    return whole.select("id", F.array_join("pieces.piece", "").alias("formatted"), "loss_mask")


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted chat."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)

    def turn(piece):
        line_end = F.instr(piece, "\n")
        return F.struct(unescaped(F.substr(piece, F.lit(len(START) + 1), line_end - len(START) - 1)).alias("role"),
                        unescaped(F.substr(piece, line_end + 1)).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)
