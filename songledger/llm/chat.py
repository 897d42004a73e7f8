"""Chat formatting: the cheapest repair of each conversation's roles.

A legal conversation has at most one system turn, first, then user and
assistant turns in alternation, from a user turn on.  Dynamic programming
over this automaton finds the least costly way to make a conversation legal:
merge a turn into the one before, relabel it, or insert an empty turn.  The
repaired turns are then rendered.

Rows arrive sorted, conversation after conversation.  As soon as all optimal
paths agree on a prefix, its turns are final and leave memory, so a
conversation of any length is one constant-memory stream.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

SYSTEM, USER, ASSISTANT = "system", "user", "assistant"
#: Other names in use for the three roles.
SYNONYMS = {"human": USER, "prompter": USER, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT, "developer": SYSTEM}
#: What must stand between two roles; a pair not listed is impossible.
BETWEEN = {(None, SYSTEM): (), (None, USER): (), (SYSTEM, USER): (), (USER, ASSISTANT): (), (ASSISTANT, USER): (),
           (None, ASSISTANT): (USER,), (SYSTEM, ASSISTANT): (USER,)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
_SETTLE = 64


class Repair:
    """The turns of one conversation; yields (role, texts) when final."""

    def __init__(self):
        self.costs = {None: 0.0}
        self.layers: list[tuple[str | None, dict]] = []  # (text, state -> (state before, merged))
        self.open: tuple[str, list] | None = None

    def add(self, role: str | None, text: str | None):
        costs, back = {}, {}
        # Only a system turn can stay one: else a whole conversation could
        # turn out to be one long system turn at its very end.
        for now in (USER, ASSISTANT, SYSTEM) if role == SYSTEM else (USER, ASSISTANT):
            label = 0.0 if role == now or role is None else RELABEL
            for before, cost in self.costs.items():
                if before == now:
                    cost += label + MERGE
                elif (before, now) in BETWEEN:
                    cost += label + INSERT * len(BETWEEN[before, now])
                else:
                    continue
                if now not in costs or cost < costs[now]:
                    costs[now], back[now] = cost, before
        self.costs = costs
        self.layers.append((text, back))
        if len(self.layers) % _SETTLE == 0:
            yield from self._final(set(costs))

    def finish(self):
        best = min(self.costs, key=self.costs.get)
        yield from self._final({best})
        if self.open:
            yield self.open

    def _final(self, states: set):
        """Emit the longest prefix on which all paths to ``states`` agree."""
        at = len(self.layers)
        while at and len(states) > 1:
            at -= 1
            states = {self.layers[at][1][s] for s in states}
        if not at:
            return
        path, state = [], next(iter(states))
        for text, back in reversed(self.layers[:at]):
            path.append((back[state], state, text))
            state = back[state]
        self.layers = self.layers[at:]
        for before, now, text in reversed(path):
            if before == now:
                self.open[1].append(text)
                continue
            if self.open:
                yield self.open
            for role in BETWEEN[before, now]:
                yield role, []
            self.open = now, [text]


def render(role: str, texts: list) -> str:
    """One turn between its markers.  A text can't forge them: its own ``<|``
    gets another bar (to undo, take one from every ``<||``)."""
    return f"<|{role}|>\n" + "\n".join((t or "").replace("<|", "<||") for t in texts) + "<|end|>\n"


def _run(batches, schema: pa.Schema):
    rows, repair, position = [], None, 0
    last = last_row = object()

    def put(turns):
        nonlocal position
        for role, texts in turns:
            rows.append((last, position, role, len(texts), render(role, texts)))
            position += 1

    def out():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row == last_row:
                continue
            last_row = row
            key, _, role, text = row
            if repair is None or key != last:
                if repair:
                    put(repair.finish())
                repair, last, position = Repair(), key, 0
            role = SYNONYMS.get(role, role)
            put(repair.add(role if role in (SYSTEM, USER, ASSISTANT) else None, text))
            if len(rows) >= 2000:
                yield out()
                rows = []
    if repair:
        put(repair.finish())
    if rows:
        yield out()


def format_chats(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per repaired turn: (conversation, position from 0, role,
    n_sources, rendered).

    ``n_sources`` counts the given turns merged into it; an inserted one has
    0.  Roles are compared without case and white space at the ends; null and
    unknown ones become user or assistant turns, whichever costs less, and no
    other turn becomes a system turn.  Turns with equal order are
    taken by role and text, and a row that repeats another counts once.  A
    null text is empty.  Rows without a conversation id form one conversation.
    """
    schema = T.StructType([T.StructField(conversation, turns.schema[conversation].dataType), T.StructField("position", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("n_sources", T.LongType()), T.StructField("rendered", T.StringType())])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        yield from _run(batches, to_arrow_schema(schema))

    rows = turns.select(F.col(conversation).alias("c"), F.col(order).alias("o"), F.lower(F.trim(role)).alias("r"), F.col(text).alias("t"))
    return rows.repartition("c").sortWithinPartitions("c", "o", "r", "t").mapInArrow(run, schema)
