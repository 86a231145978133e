"""Chat conversations as training text, from a declarative template.

A template says how a turn is marked, which roles are trained on and which roles may follow
each other.  Conversations become lists of text segments with a loss flag each.  Control
strings inside texts are escaped, so a turn can never end early or begin inside another.

The order of roles is checked by a finite-state machine.  A conversation is cut into runs of
turns; each run is summed up by where it leads from every state, and the runs are then
chained.  So even one conversation with a large share of all turns is read by many tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks may be any text without backslashes; the beginning and the end of a turn take at
    least two characters, the first two unlike, so that a text can be kept from holding them."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    #: Roles whose text is trained on.
    loss_roles: tuple[str, ...] = ("assistant",)
    #: By state, the roles that may come next.  A role's name is also the state it leads to.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    })
    #: States in which a conversation may end.
    accepts: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for mark in self.marks:
            if len(mark) < 2 or mark[0] == mark[1]:
                raise ValueError(f"a mark begins with two unlike characters, unlike {mark!r}")
        if not self.after_role or "\\" in self.start + self.after_role + self.end:
            raise ValueError("marks hold no backslashes, and something must follow the role")
        for mark, later in ((self.start, self.after_role), (self.start, self.end), (self.after_role, self.end)):
            if later in mark or any(later.startswith(mark[i:]) for i in range(len(mark))):
                raise ValueError(f"with a text after it, {mark!r} could be taken for {later!r}")

    @property
    def marks(self) -> list[str]:
        """What no text may hold.  A single character after the role is kept out of roles only."""
        return [self.start, self.end, *([self.after_role] if len(self.after_role) > 1 else [])]

    @property
    def states(self) -> list[str]:
        return list(self.follows)

    def moves(self, role: str) -> list[int]:
        """The state that ``role`` leads to from each state, and at last from the dead end."""
        dead = len(self.follows)
        return [self.states.index(role) if role in allowed else dead for allowed in self.follows.values()] + [dead]


CHAT = Template()


def _between(template: Template, backslash: str) -> str:
    """A pattern for the place between a mark's first two characters, where a backslash goes;
    any number of them may be there already."""
    pairs = sorted({mark[:2] for mark in template.marks})
    return "|".join(f"(?<={re.escape(a)}){backslash}(?=\\\\*{re.escape(b)})" for a, b in pairs)


def escape(text: Column, template: Template = CHAT) -> Column:
    """Parts the first two characters of every mark by a backslash, or by one more."""
    return F.regexp_replace(text, _between(template, ""), r"\\")


def unescape(text: Column, template: Template = CHAT) -> Column:
    return F.regexp_replace(text, _between(template, r"\\"), "")


def _segments(turn: Column, template: Template) -> Column:
    # A role can't hold the beginning of a turn, so this stands for what follows a role.
    role = F.replace(escape(turn["role"], template), F.lit(template.after_role), F.lit(template.start))
    trained = turn["role"].isin(*template.loss_roles)
    return F.array(
        F.struct(F.concat(F.lit(template.start), role, F.lit(template.after_role)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(turn["text"], template).alias("text"), trained.alias("loss")),
        F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
    )


def format_conversations(turns: DataFrame, template: Template = CHAT, run_length: int = 256) -> DataFrame:
    """One row for each ``conv_id``: ``segments`` (text, loss) in turn order, and ``valid``,
    whether the roles come in an order that the template accepts.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Null roles and texts count as empty; rows without a turn number come first, rows with
    equal numbers are ordered by role and text, and repeated rows are kept."""
    states, dead = range(len(template.states) + 1), len(template.states)
    roles = sorted({r for allowed in template.follows.values() for r in allowed})
    moves = F.create_map(*(x for r in roles for x in (F.lit(r), F.array(*map(F.lit, template.moves(r))))))
    nowhere = F.array(*(F.lit(dead) for _ in states))

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    runs = turns.groupBy("conv_id", F.floor(F.col("turn") / run_length).alias("run")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def step(reached: Column, t: Column) -> Column:
        move = F.coalesce(F.element_at(moves, t["role"]), nowhere)
        return F.transform(reached, lambda state: F.element_at(move, state + 1))

    runs = runs.select(
        "conv_id", "run",
        F.aggregate("turns", F.array(*map(F.lit, states)), step).alias("leads"),
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
    )
    whole = runs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("run", "leads", "segments"))).alias("runs"))
    last = F.aggregate("runs", F.lit(0), lambda state, run: F.element_at(run["leads"], state + 1))
    return whole.select(
        "conv_id",
        F.flatten(F.transform("runs", lambda run: run["segments"])).alias("segments"),
        last.isin(*(template.states.index(s) for s in template.accepts)).alias("valid"),
    )


def formatted_text(segments: Column | str) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column | str, template: Template = CHAT) -> Column:
    """All text that is trained on, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")


def read_turns(formatted: Column | str, template: Template = CHAT) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, rf"\Q{template.end}\E")  # what follows the last end is empty
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        part = F.substr(part, F.lit(len(template.start) + 1))
        role = F.substring_index(part, template.after_role, 1)
        text = F.substr(part, F.length(role) + len(template.after_role) + 1)
        role = F.replace(role, F.lit(template.start), F.lit(template.after_role))
        return F.struct(unescape(role, template).alias("role"), unescape(text, template).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Formats ``turns`` and sums up what can be read back from the result: the turns, the
    text that is trained on, and the length of it all."""
    done = format_conversations(turns, template).withColumn("formatted", formatted_text("segments"))
    done = done.withColumns({"read": read_turns("formatted", template), "trained": loss_text("segments", template)})
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
