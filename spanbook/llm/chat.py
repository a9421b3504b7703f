"""Render conversations as training text that is guaranteed to parse back to the original turns.

The grammar is ``begin (opener body closer)*``, where no body contains a control string. Each turn
is first rendered verbatim and round-trip checked against its source. On a mismatch, the conflicting
characters are escaped, falling back to escaping every special character. Most texts are therefore
unchanged, and none can terminate its turn early or inject another. Everything here runs in the JVM.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanbook.llm.expressions import (
    bind,
    extract_matches,
    null_to_empty,
    prefix_scan,
    with_slices,
)
from spanbook.operators.barrier import with_pushdown_barrier
from spanbook.operators.sequences import Sequences, SumBefore
from spanbook.operators.skew import Lookup
from spanbook.sources.scratch import materialise

TURNS_PER_PART = 1000
_TURN_ORDER = ["unnumbered", "turn", "role", "rendered"]
# Long conversations are range-partitioned. The boundaries are broadcast, so they must be short.
_CUT_POINT_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format: a begin marker, plus an opener and closer per role.

    Unknown roles are wrapped in the ``other`` markers, with the role name on the first line.
    Characters are escaped as numeric character references, such as ``&#60;``.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str]

    def __post_init__(self) -> None:
        openers = [opener for opener, _ in self._markers]
        if len(set(openers)) < len(openers):
            raise ValueError("every role needs an opener of its own")
        if any(inner in outer for inner, outer in permutations(self._controls, 2)):
            raise ValueError("no control string may be part of another")
        if any(control[0] in "&#;0123456789\n" for control in self._controls):
            raise ValueError("no control string may begin like an escape or a line")

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn with the least escaping needed to round-trip ``role`` and ``text``."""
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))

        def keep_if_round_trips(turn: Column) -> Column:
            return F.when(self._parse_turns(turn) == expected, turn)

        def try_escape_level(acc: Column, level: Column) -> Column:
            body = (
                F.when(level == 0, text)
                .when(level == 1, self._escape_conflicts(text))
                .otherwise(_escape(text, self._special))
            )
            turn = F.concat(self.opening(role), body, self.closing(role))
            return F.coalesce(acc, bind(turn, keep_if_round_trips))

        return F.aggregate(
            F.lit([0, 1, 2]), F.lit(None).cast("string"), try_escape_level
        )

    def parse(self, formatted: Column) -> Column:
        """Parse each turn's ``role`` and ``text``, or return null if the input is malformed."""
        turns = F.substr(formatted, F.lit(len(self.begin) + 1))
        return F.when(formatted.startswith(self.begin), bind(turns, self._parse_turns))

    def unescape(self, body: Column) -> Column:
        """Restore the original text from an escaped turn body."""
        return _unescape(body, self._special)

    def opening(self, role: Column) -> Column:
        """Return the prefix that precedes a turn body for ``role``."""
        default = F.concat(
            F.lit(self.other[0]), _escape(role, f"{self._special}\n"), F.lit("\n")
        )
        return F.coalesce(
            _looked_up(role, {k: v[0] for k, v in self.roles.items()}), default
        )

    def closing(self, role: Column) -> Column:
        """Return the suffix that follows a turn body for ``role``."""
        closer = _looked_up(role, {k: v[1] for k, v in self.roles.items()})
        return F.coalesce(closer, F.lit(self.other[1]))

    @property
    def _markers(self) -> list[tuple[str, str]]:
        return [*self.roles.values(), self.other]

    @property
    def _controls(self) -> list[str]:
        return sorted(
            {self.begin, *(marker for pair in self._markers for marker in pair)} - {""}
        )

    @property
    def _special(self) -> str:
        """The characters that may need escaping, in the order they are escaped."""
        return "&" + "".join(sorted({control[0] for control in self._controls}))

    def _escape_conflicts(self, text: Column) -> Column:
        conflicts = [*map(_to_char_reference, self._special), *self._controls]
        for char in self._special:
            pattern = f"(?={_build_alternation_pattern(c for c in conflicts if c[0] == char)}){re.escape(char)}"
            text = F.regexp_replace(text, pattern, _to_char_reference(char))
        return text

    def _parse_turns(self, text: Column) -> Column:
        def parse_tokens(tokens: Column) -> Column:
            markers, gaps = tokens["markers"], tokens["gaps"]

            def parse_turn(opener: Column, index: Column) -> Column:
                closer = F.get(markers, 2 * index + 1)
                is_closed = _looked_up(opener, dict(self._markers)) == closer
                body = gaps[2 * index + 1]
                return F.when(
                    is_closed & (gaps[2 * index] == ""), self._parse_body(opener, body)
                )

            def keep_if_complete(parsed_turns: Column) -> Column:
                no_trailing_text = F.element_at(gaps, -1) == ""
                return F.when(
                    F.forall(parsed_turns, F.isnotnull) & no_trailing_text, parsed_turns
                )

            openers = F.filter(markers, lambda _, i: i % 2 == 0)
            return bind(F.transform(openers, parse_turn), keep_if_complete)

        pattern = _build_alternation_pattern(self._controls)
        tokens = extract_matches(text, pattern).alias("markers"), F.split(
            text, pattern
        ).alias("gaps")
        return bind(F.struct(*tokens), parse_tokens)

    def _parse_body(self, opener: Column, body: Column) -> Column:
        known_role = _looked_up(opener, {v[0]: k for k, v in self.roles.items()})
        first_line = F.substring_index(body, "\n", 1)
        text = F.when(
            known_role.isNull(), F.substr(body, F.length(first_line) + 2)
        ).otherwise(body)
        role = F.coalesce(known_role, _unescape(first_line, f"{self._special}\n"))
        return F.struct(role.alias("role"), self.unescape(text).alias("text"))


INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[TURN]", "[/TURN]"),
)


def render_turns(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Render each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) without a shuffle.

    Returns ``conv_id``, ``turn``, ``role``, ``rendered``, the body's code point offsets
    ``body_start`` and ``body_end``, and a ``source_hash``. A null role or text is treated as empty.
    """
    role, text = F.col("role"), F.col("text")
    filled = turns.select(
        "conv_id", "turn", *(null_to_empty(c).alias(c) for c in ("role", "text"))
    )
    rendered = with_pushdown_barrier(
        filled.withColumn("rendered", template.render(role, text)), "rendered"
    )
    return rendered.select(
        "conv_id",
        "turn",
        "role",
        "rendered",
        F.length(template.opening(role)).alias("body_start"),
        (F.length("rendered") - F.length(template.closing(role))).alias("body_end"),
        _source_hash(role, text).alias("source_hash"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format turns as rows of ``conv_id``, ``part``, ``formatted``, ``loss_mask`` and ``is_whole``.

    A conversation of up to ``turns_per_part`` turns produces a single row. Longer ones are split
    into zero-indexed parts of that size, which bounds task memory regardless of turn numbering.

    The loss mask lists the ``[start, end)`` code point spans of the trained role's texts. Turns are
    ordered by number, nulls last, with ties broken by role and rendered text. Duplicate rows are
    kept as repeated turns, and rows with a null ``conv_id`` form one conversation. Each output is
    parsed again and validated against the source; a mismatch fails the job.
    """
    if turns_per_part < 1:
        raise ValueError("a part has at least one turn")

    def format_whole(df: DataFrame) -> DataFrame:
        rendered = render_turns(df, template).withColumn("part", F.lit(0).cast("long"))
        return _assemble_parts(rendered, template, trained_role).withColumn(
            "is_whole", F.lit(True)
        )

    def format_in_parts(df: DataFrame) -> DataFrame:
        rendered = _assign_parts(render_turns(df, template), turns_per_part)
        return _assemble_parts(rendered, template, trained_role).withColumn(
            "is_whole", F.lit(False)
        )

    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct("conv_id").alias("key")
    sizes = turns.groupBy("conv_id").count()
    long_convs = Lookup(
        materialise(sizes.filter(F.col("count") > turns_per_part).select(join_key))
    )
    if long_convs.is_empty:
        return format_whole(turns)
    keyed_turns = turns.select("conv_id", "turn", "role", "text", join_key)
    return format_whole(long_convs.join(keyed_turns, ["key"], "left_anti")).unionByName(
        format_in_parts(long_convs.join(keyed_turns, ["key"], "left_semi"))
    )


def extract_masked_texts(
    formatted: Column, mask: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Return an array of the unescaped texts covered by a loss mask."""
    return with_slices(
        formatted,
        lambda slicer: F.transform(
            mask, lambda span: template.unescape(slicer(span.start, span.end))
        ),
    )


def _assign_parts(rendered: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a ``part`` based on its position in the conversation.

    Duplicate turns tie under any ordering, so they are collapsed into one row with a count and
    exploded again only after repartitioning by part.
    """
    turn_counts = materialise(
        rendered.groupBy(rendered.columns)
        .count()
        .withColumn("unnumbered", F.isnull("turn"))
    )
    truncated = {
        name: F.substring(name, 1, _CUT_POINT_CHARS) for name in ("role", "rendered")
    }
    conversations = Sequences(
        turn_counts.withColumns(truncated), ["conv_id"], _TURN_ORDER
    )
    first = F.col("first")
    last = F.col("first") + F.col("count") - 1
    parts = F.sequence(F.floor(first / turns_per_part), F.floor(last / turns_per_part))
    part_start = F.col("part") * turns_per_part
    positions = F.sequence(
        F.greatest(first, part_start), F.least(last, part_start + turns_per_part - 1)
    )
    n_partitions = int(rendered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        conversations.scan(turn_counts, first=SumBefore(F.col("count")))
        .withColumn("part", F.explode(parts))
        .repartition(n_partitions, "conv_id", "part")
        .withColumn("place", F.explode(positions))
        .select(*rendered.columns, "part")
    )


def _assemble_parts(
    rendered: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Concatenate the rendered turns of each part and build the loss mask for the trained role."""
    turn = F.struct(*_TURN_ORDER, "body_start", "body_end", "source_hash")
    sorted_turns = F.col("turns")

    def get_loss_span(turn: Column, end: Column) -> Column:
        start = end - F.length(turn["rendered"])
        span = (start + turn["body_start"]).alias("start"), (
            start + turn["body_end"]
        ).alias("end")
        return F.when(turn["role"] == trained_role, F.struct(*span))

    def validate_round_trip(formatted: Column) -> Column:
        hashes = F.transform(
            template.parse(formatted), lambda t: _source_hash(t.role, t.text)
        )
        error_msg = F.format_string(
            "conversation %s does not parse back to its turns", "conv_id"
        )
        hashes_match = hashes == sorted_turns["source_hash"]
        return F.when(hashes_match, formatted).otherwise(F.raise_error(error_msg))

    lengths = F.transform(sorted_turns["rendered"], F.length)
    ends = F.transform(
        prefix_scan(lengths, lambda a, b: a + b), lambda end: end + len(template.begin)
    )
    formatted = F.concat_ws("", F.lit(template.begin), sorted_turns["rendered"])
    conversations = (
        rendered.withColumn("unnumbered", F.isnull("turn"))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "part",
            bind(formatted, validate_round_trip).alias("formatted"),
            F.array_compact(F.zip_with(sorted_turns, ends, get_loss_span)).alias(
                "loss_mask"
            ),
        )
    )
    return with_pushdown_barrier(conversations, "formatted", "loss_mask")


def _source_hash(role: Column, text: Column) -> Column:
    return F.xxhash64(role, text)


def _looked_up(key: Column, mapping: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit([*mapping]), F.lit([*mapping.values()])), key
    )


def _build_alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _escape(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(_to_char_reference(character)))
    return text


def _unescape(text: Column, characters: str) -> Column:
    for character in reversed(characters):
        text = F.replace(text, F.lit(_to_char_reference(character)), F.lit(character))
    return text
