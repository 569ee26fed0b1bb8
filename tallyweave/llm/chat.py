"""Turning conversations into training text by a declarative template, with built-in functions only.

The template is a finite-state machine. Its state is the role that spoke last, which decides who may speak next, how
the turn is written and whether its text is learned.

Turns have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. They are ordered by ``turn``,
nulls last, and ties by role and text. A null role or text counts as empty, and a null ``conv_id`` is a conversation
like any other. Repeated rows are repeated turns.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.words import evaluate_once, text_or_empty
from tallyweave.operators.ordered import OrderedGroups

ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A state of the machine."""

    title: str
    followed_by: tuple[str, ...]
    may_open: bool = False
    may_close: bool = False
    learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, its role's title, ``separator``, its text and ``closing``.

    Inside a text, ESCAPE and the ``controls`` are replaced by ESCAPE and a digit, so no text can forge a turn. With
    ``learn_closing``, the closing of a learned turn is learned too, which teaches a model to stop.
    """

    roles: Mapping[str, Role]
    opening: str
    separator: str
    closing: str
    controls: tuple[str, ...]
    learn_closing: bool = False

    def __post_init__(self):
        reserved = (*self.controls, self.separator)
        if len(reserved) > 9 or any(
            not text or ESCAPE in text or text[0].isdigit() for text in reserved
        ):
            raise ValueError(
                "at most eight controls; they and the separator hold no escape and start with no digit"
            )
        if not any(control in self.closing for control in self.controls):
            raise ValueError(
                "the closing must contain a control, or a text could end its turn"
            )
        if any(
            mark.endswith(mark[:size])
            for mark in (self.separator, self.closing)
            for size in range(1, len(mark))
        ):
            raise ValueError("the separator and the closing must not end as they begin")
        titles = {role.title for role in self.roles.values()}
        if len(titles) < len(self.roles) or any(
            text in title for title in titles for text in (ESCAPE, *reserved)
        ):
            raise ValueError(
                "titles must differ, and hold no escape, control or separator"
            )

    def escape(self, text: Column, in_title: bool = False) -> Column:
        """A text without control strings."""
        for plain, escaped in self._escapes(in_title):
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return text

    def unescape(self, text: Column, in_title: bool = False) -> Column:
        """The inverse of :meth:`escape`."""
        for plain, escaped in reversed(self._escapes(in_title)):
            text = F.replace(text, F.lit(escaped), F.lit(plain))
        return text

    def _escapes(self, in_title: bool) -> list[tuple[str, str]]:
        reserved = [ESCAPE, *self.controls] + [self.separator] * in_title
        return [(text, f"{ESCAPE}{digit}") for digit, text in enumerate(reserved)]


HEADINGS_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("System", followed_by=("user",), may_open=True),
        "user": Role("User", followed_by=("assistant",), may_open=True),
        "assistant": Role(
            "Assistant", followed_by=("user", "tool"), may_close=True, learned=True
        ),
        "tool": Role("Tool", followed_by=("assistant", "tool")),
    },
    opening="### ",
    separator=": ",
    closing="</turn>\n",
    controls=("###", "</turn>"),
)


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Run the machine over each conversation, and give its first ``problem`` and ``problem_turn``, or nulls.

    The problems are UNNUMBERED_TURN, REPEATED_TURN, UNKNOWN_ROLE, BAD_OPENING, BAD_TRANSITION and BAD_ENDING. No
    text is shuffled, and a very long conversation is checked in slices.
    """
    role = F.col("role")
    turn = F.col("turn")
    before = F.col("before")
    steps = turns.groupBy(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
    )
    order = ["unnumbered", "turn", "role"]
    ordered = OrderedGroups(steps.count(), ["conv_id"], order)
    is_allowed = F.lit(False)
    for name, state in template.roles.items():
        is_allowed |= (before["role"] == name) & role.isin(*state.followed_by)
    problem = (
        F.when(F.col("unnumbered"), "UNNUMBERED_TURN")
        .when((F.col("count") > 1) | (before["turn"] == turn), "REPEATED_TURN")
        .when(~role.isin(*template.roles), "UNKNOWN_ROLE")
        .when(before.isNull() & ~_has_flag(role, template, "may_open"), "BAD_OPENING")
        .when(before.isNotNull() & ~is_allowed, "BAD_TRANSITION")
    )
    walked = (
        ordered.before(before=ordered.last_of(role))
        .groupBy("conv_id")
        .agg(
            F.min(
                F.when(problem.isNotNull(), F.struct(*order, problem.alias("name")))
            ).alias("first"),
            F.max(F.struct(*order)).alias("last"),
        )
    )
    found = F.isnotnull("first")
    ends_badly = ~_has_flag(F.col("last.role"), template, "may_close")
    return walked.select(
        "conv_id",
        F.when(found, F.col("first.name"))
        .when(ends_badly, "BAD_ENDING")
        .alias("problem"),
        F.when(found, F.col("first.turn"))
        .when(ends_badly, F.col("last.turn"))
        .alias("problem_turn"),
    )


def with_segments(
    turns: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Add each turn's ``segments``: its heading, text and closing, each a ``text`` with a ``loss`` flag.

    This is a projection, so it suits conversations of any length. A role that the template lacks is written as
    ESCAPE and its escaped name, and is never learned.
    """
    return turns.withColumn(
        "segments",
        _build_segments(text_or_empty("role"), text_or_empty("text"), template),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """One training example per conversation: its ``segments``, their concatenation ``formatted``, and any problem.

    Conversations that fail :func:`check_turn_order` are formatted too, and the caller decides about them. An example
    is one row and must fit in memory; for longer logs, store the rows of :func:`emit_segments` instead.
    """
    order = F.struct(
        F.isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    # A struct is never null, so this key joins a null id too, and the texts are still shuffled only once.
    key = F.struct("conv_id").alias("key")
    gathered = turns.groupBy(key).agg(
        F.sort_array(F.collect_list(order)).alias("turns")
    )
    verdicts = validate_turn_order(turns, template).select(
        key, "problem", "problem_turn"
    )
    segments = F.flatten(
        F.transform(
            "turns", lambda turn: _build_segments(turn["role"], turn["text"], template)
        )
    )
    return (
        gathered.join(verdicts, "key")
        .select("key.conv_id", segments.alias("segments"), "problem", "problem_turn")
        .withColumn("formatted", F.concat_ws("", "segments.text"))
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = HEADINGS_TEMPLATE
) -> Column:
    """Read the ``role`` and ``text`` of each turn back from formatted text."""
    roles = _map_literal({state.title: name for name, state in template.roles.items()})

    def parsed(body: Column) -> Column:
        title = F.substring_index(body, template.separator, 1)
        unlisted = template.unescape(
            F.substr(title, F.lit(len(ESCAPE) + 1)), in_title=True
        )
        text = template.unescape(
            F.substr(body, F.length(title) + len(template.separator) + 1)
        )
        return F.struct(
            F.coalesce(roles[title], unlisted).alias("role"), text.alias("text")
        )

    pattern = "".join(f"\\x{{{ord(character):x}}}" for character in template.closing)
    written = F.array_remove(F.split(formatted, pattern), "")
    return F.transform(
        written,
        lambda turn: evaluate_once(
            F.substr(turn, F.lit(len(template.opening) + 1)), parsed
        ),
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = HEADINGS_TEMPLATE
) -> Column:
    """All text under the loss mask, unescaped."""
    return template.unescape(
        F.concat_ws("", F.filter(segments, lambda segment: segment["loss"])["text"])
    )


def compute_round_trip_stats(
    examples: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Control figures taken from formatted conversations alone, to hold against the turns that went in.

    ``turns_sha256`` digests the role and text of each turn, each followed by a line break. ``loss_chars`` and
    ``loss_sha256`` measure the :func:`learned_text`.
    """
    parsed = examples.select(
        "conv_id",
        parse_turns(F.col("formatted"), template).alias("turns"),
        extract_loss_text(F.col("segments"), template).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "problem",
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "problem",
    )


def _build_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    titles = _map_literal({name: state.title for name, state in template.roles.items()})
    title = F.coalesce(
        titles[role], F.concat(F.lit(ESCAPE), template.escape(role, in_title=True))
    )
    learned = _has_flag(role, template, "learned")
    parts = [
        (
            F.concat(F.lit(template.opening), title, F.lit(template.separator)),
            F.lit(False),
        ),
        (template.escape(text), learned),
        (F.lit(template.closing), learned & F.lit(template.learn_closing)),
    ]
    return F.array(
        *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
    )


def _has_flag(role: Column, template: ChatTemplate, flag: str) -> Column:
    return role.isin(
        [name for name, state in template.roles.items() if getattr(state, flag)]
    )


def _map_literal(values: Mapping[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
