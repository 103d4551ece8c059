"""Chat formatting: bring prompt, instruction and message records into one marked-up text with a loss mask.

The nested field names of a JSON record, hashed, are its schema fingerprint. It selects a declarative mapping,
which says where the record keeps its turns. The template marks each turn, and escapes control strings inside of
texts so that they can't pass for marks and can be restored exactly.

Defined cases: a null text or role is empty; a record of unknown layout or invalid JSON has null turns and a null
result; repeated records are formatted alike; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"

#: Field names of a layout: either the list of turns with its role and text fields, or (role, field) in order.
LAYOUTS: dict[str, tuple[str, str, str] | list[tuple[str, str]]] = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": ("messages", "role", "content"),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": ("conversations", "from", "value"),
    "OBJECT<prompt, response>": [("user", "prompt"), ("assistant", "response")],
    "OBJECT<input, instruction, output>": [("system", "instruction"), ("user", "input"), ("assistant", "output")],
}
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant"}


def fingerprint(record: Column) -> Column:
    """Hash of the record's nested field names, whatever the types of their values."""
    names = F.regexp_replace(F.schema_of_variant(record), ": (?!OBJECT|ARRAY)[A-Z]+(?:\\([0-9,]+\\))?", "")
    return F.xxhash64(names)


def canonical_turns(record: Column) -> Column:
    """The turns of a variant record, or null for a layout without a mapping."""
    turns = F.lit(None).cast(TURNS)
    for names, mapping in LAYOUTS.items():
        if isinstance(mapping, tuple):
            field, role, text = mapping
            items = F.try_variant_get(record, f"$.{field}", f"array<struct<`{role}`:string,`{text}`:string>>")
            found = F.transform(items, _turn_reader(role, text))
        else:
            found = F.array(
                *(_turn(F.lit(role), F.try_variant_get(record, f"$.{field}", "string")) for role, field in mapping)
            )
        turns = F.when(fingerprint(record) == F.xxhash64(F.lit(names)), found.cast(TURNS)).otherwise(turns)
    return turns


def _turn(role: Column, text: Column) -> Column:
    named = F.coalesce(role, F.lit(""))
    for other, name in ROLES.items():
        named = F.when(role == other, name).otherwise(named)
    return F.struct(named.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turn_reader(role: str, text: str):
    return lambda item: _turn(item[role], item[text])


def escape(text: Column) -> Column:
    """Put one more backslash into each `<|`, so that none is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_turns(turns: Column) -> Column:
    """struct(text, loss): the marked-up text, and the (start, end) of each assistant text in it."""

    def add(seen: Column, turn: Column) -> Column:
        head = F.concat(F.lit(START), _escape_role(turn["role"]), F.lit("\n"))
        body = escape(turn["text"])
        start = seen["at"] + F.length(head)
        end = start + F.length(body)
        span = F.struct(start.alias("start"), end.alias("end"))
        loss = F.when(turn["role"] == "assistant", F.concat(seen["loss"], F.array(span))).otherwise(seen["loss"])
        parts = F.concat(seen["parts"], F.array(F.concat(head, body, F.lit(f"{END}\n"))))
        return F.struct((end + len(END) + 1).alias("at"), parts.alias("parts"), loss.cast("array<struct<start:int,end:int>>").alias("loss"))

    none = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<string>").alias("parts"),
        F.array().cast("array<struct<start:int,end:int>>").alias("loss"),
    )
    finish = lambda seen: F.struct(F.array_join(seen["parts"], "").alias("text"), seen["loss"].alias("loss"))
    return F.aggregate(turns, none, add, finish)


def read_turns(text: Column) -> Column:
    """The turns of a marked-up text, restored."""
    marked = F.filter(F.split(text, r"<\|im_start\|>"), lambda part: part != "")
    return F.transform(
        marked,
        lambda part: F.struct(
            _unescape_role(F.substring_index(part, "\n", 1)).alias("role"),
            unescape(F.regexp_extract(part, r"^[^\n]*\n((?s:.*))<\|im_end\|>\n$", 1)).alias("text"),
        ),
    )


def read_loss(formatted: Column) -> Column:
    """The texts under the loss mask, restored."""
    cut = lambda span: unescape(F.substring(formatted["text"], span["start"] + 1, span["end"] - span["start"]))
    return F.transform(formatted["loss"], cut)


def format_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Add `formatted` to rows with a JSON text column."""
    turns = canonical_turns(F.try_parse_json(F.col(column)))
    return records.withColumn("formatted", F.when(turns.isNotNull(), format_turns(turns)))


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Counts and hashes of what can be read back from each formatted conversation."""
    turns = read_turns(F.col("formatted.text"))
    spelled = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return formatted.select("conv_id", "formatted", turns.alias("turns"), F.array_join(read_loss(F.col("formatted")), "").alias("loss")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spelled, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted.text").cast("long").alias("formatted_chars"),
    )
