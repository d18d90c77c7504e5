"""Normalize chat records with different layouts into (role, text) turns.

A record's *fingerprint* is a hash of its non-null field paths, such as ``messages[].role``. Each
distinct fingerprint is matched once against the declared `ChatLayout` list. The selected layout's
rules are compiled to Spark expressions and convert every record with that fingerprint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from marketloom.operators.skew import lookup
from marketloom.runtime import checkpointed

# Separator for values joined into one text, such as an instruction and its input.
TEXT_SEPARATOR = "\n\n"

_NODES_TYPE = "array<struct<path string, value variant>>"


@dataclass(frozen=True)
class FixedRoleRule:
    """Build a turn with a fixed `role` from the values at the `texts` paths, if any exist."""

    role: str
    texts: tuple[str, ...]

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths this rule reads."""
        return self.texts

    def turns(self, value: Column) -> Column:
        """Extract an array of turns from a variant column."""
        return _make_turn_if_nonempty(
            F.lit(self.role), _extract_strings(value, self.texts)
        )


@dataclass(frozen=True)
class MessageRule:
    """Build a turn whose role is read from the `role` path and normalized with `aliases`."""

    role: str
    texts: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths this rule reads."""
        return (self.role, *self.texts)

    def turns(self, value: Column) -> Column:
        """Extract an array of turns from a variant column."""
        role = F.array_join(_extract_strings(value, [self.role]), "")
        if self.aliases:
            alias_map = F.create_map(*map(F.lit, chain(*self.aliases.items())))
            role = F.coalesce(F.try_element_at(alias_map, role), role)
        return _make_turn(role, _extract_strings(value, self.texts))


@dataclass(frozen=True)
class AlternatingRule:
    """Build one turn per element of the array at `path`, cycling through `roles` by index.

    A null or nested element produces no turn but still uses its index, so later roles do not shift.
    Inside a `ForEachRule`, an empty path refers to an element that is itself an array.
    """

    path: str = ""
    roles: tuple[str, ...] = ("user", "assistant")

    def __post_init__(self) -> None:
        if not self.roles:
            raise ValueError("there must be a role")

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths this rule reads."""
        return (f"{self.path}[]",)

    def turns(self, value: Column) -> Column:
        """Extract an array of turns from a variant column."""

        def build_turn(item: Column, index: Column) -> Column:
            role = F.lit(list(self.roles))[index % len(self.roles)]
            return _make_turn_if_nonempty(role, _extract_strings(item, [""]))

        return F.flatten(F.transform(_get_array(value, self.path), build_turn))


@dataclass(frozen=True)
class ForEachRule:
    """Apply `rules` to every element of the array at `path`."""

    path: str
    rules: tuple[TurnRule, ...]

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths this rule reads."""
        paths = (f"{self.path}[].{path}" for rule in self.rules for path in rule.paths)
        return tuple(path.replace(".[]", "[]") for path in paths)

    def turns(self, value: Column) -> Column:
        """Extract an array of turns from a variant column."""
        items = _get_array(value, self.path)
        return F.flatten(
            F.transform(items, lambda item: _extract_turns(self.rules, item))
        )


TurnRule = FixedRoleRule | MessageRule | AlternatingRule | ForEachRule


@dataclass(frozen=True)
class ChatLayout:
    """Conversion `rules` for records that have a value at every required path in `needs`."""

    name: str
    needs: tuple[str, ...]
    rules: tuple[TurnRule, ...]

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths this layout's rules read."""
        return tuple(path for rule in self.rules for path in rule.paths)


_SYSTEM_RULE = FixedRoleRule("system", ("system", "system_prompt"))
_HISTORY_RULE = ForEachRule("history", (AlternatingRule(),))
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Layouts commonly found in public chat and instruction datasets.
LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM_RULE,
            ForEachRule(
                "messages", (MessageRule("role", ("content", "content[].text")),)
            ),
        ),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_RULE,
            ForEachRule(
                "conversations", (MessageRule("from", ("value",), _ROLE_ALIASES),)
            ),
        ),
    ),
    ChatLayout(
        "parts",
        ("contents[].role",),
        (
            _SYSTEM_RULE,
            ForEachRule(
                "contents", (MessageRule("role", ("parts[].text",), _ROLE_ALIASES),)
            ),
        ),
    ),
    ChatLayout("dialogue", ("dialog[]",), (_SYSTEM_RULE, AlternatingRule("dialog"))),
    ChatLayout(
        "exchanges",
        ("turns[].user",),
        (
            _SYSTEM_RULE,
            ForEachRule(
                "turns",
                (
                    FixedRoleRule("user", ("user",)),
                    FixedRoleRule("assistant", ("assistant",)),
                ),
            ),
        ),
    ),
    ChatLayout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_RULE,
            _HISTORY_RULE,
            FixedRoleRule("user", ("instruction", "input", "context")),
            FixedRoleRule("assistant", ("output", "response")),
        ),
    ),
    ChatLayout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_RULE,
            _HISTORY_RULE,
            FixedRoleRule("user", ("prompt",)),
            FixedRoleRule("assistant", ("completion", "response")),
        ),
    ),
    ChatLayout(
        "question",
        ("question",),
        (
            _SYSTEM_RULE,
            FixedRoleRule("user", ("question",)),
            FixedRoleRule("assistant", ("answer", "response")),
        ),
    ),
    ChatLayout("single message", (), (MessageRule("role", ("text", "content")),)),
)


def profile_layouts(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Count ``records`` per ``fingerprint`` and select the best ``layout`` for its ``paths``.

    Among layouts whose required paths are present, the one that reads the most paths is selected,
    with ties broken by declaration order. It must read at least one path, unless the record has
    none. ``unread`` lists the paths the layout ignores, or all paths if no layout matches. Null
    values have no path. A null, scalar or malformed JSON record has only the empty path, which no
    layout reads.
    """
    fingerprint_counts = (
        _with_field_paths(records, layouts).groupBy("fingerprint", "paths").count()
    )
    candidates = []
    for rank, layout in enumerate(layouts):
        unread = F.array_except("paths", F.lit(list(layout.paths)))
        is_match = (F.size(unread) < F.size("paths")) | (F.size("paths") == 0)
        for path in layout.needs:
            is_match &= F.array_contains("paths", path)
        result_cols = F.lit(layout.name).alias("layout"), unread.alias("unread")
        candidates.append(
            F.when(is_match, F.struct(F.size(unread), F.lit(rank), *result_cols))
        )
    matched = fingerprint_counts.withColumn("best", F.array_min(F.array(*candidates)))
    unread = "coalesce(best.unread, paths) AS unread"
    return matched.selectExpr(
        "fingerprint", "paths", "count AS records", "best.layout", unread
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse each ``record``, returning ``conv_id``, ``position``, ``layout`` and ``turns``.

    A record is a JSON string, struct or variant holding all or part of a conversation. Each turn
    has a ``role`` and a ``text``, which default to empty strings when missing. ``layout`` and
    ``turns`` are null if `profile_layouts` finds no matching layout or Spark cannot parse the JSON,
    for example when a string exceeds 20 million characters. Ids and positions are passed through
    unchanged and may be null. Duplicate rows are preserved.
    Extra columns are ignored, and empty input produces empty output.
    """
    layout_lookup = checkpointed(
        profile_layouts(records, layouts).select("fingerprint", "layout")
    )
    fingerprinted = _with_field_paths(records, layouts, "conv_id", "position").drop(
        "paths"
    )
    matched = lookup(
        fingerprinted,
        layout_lookup,
        layout_lookup.count(),
        ["fingerprint"],
        ["conv_id", "position"],
    )
    turn_exprs = (
        F.when(
            F.col("layout") == layout.name,
            _extract_turns(layout.rules, F.col("record")),
        )
        for layout in layouts
    )
    return matched.select(
        "conv_id", "position", "layout", F.coalesce(*turn_exprs).alias("turns")
    )


def _with_field_paths(
    records: DataFrame, layouts: Sequence[ChatLayout], *passthrough_cols: str
) -> DataFrame:
    """Convert ``record`` to a variant and add its sorted ``paths`` and their ``fingerprint``."""
    if len({layout.name for layout in layouts}) < max(len(layouts), 1):
        raise ValueError("there must be a layout, and each must have a name of its own")
    converters = {StringType: F.try_parse_json, VariantType: F.col}
    to_variant = converters.get(
        type(records.schema["record"].dataType), F.to_variant_object
    )
    max_depth = max(
        1 + path.count(".") + path.count("[]")
        for layout in layouts
        for path in layout.paths
    )
    return (
        records.select(*passthrough_cols, to_variant("record").alias("record"))
        .withColumn("paths", _extract_field_paths(F.col("record"), max_depth))
        .withColumn("fingerprint", F.xxhash64("paths"))
    )


def _extract_field_paths(record: Column, max_depth: int) -> Column:
    """Collect leaf paths by expanding objects and arrays, truncating paths at `max_depth`."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = F.map_entries(_as_map(value))
        return F.coalesce(
            F.transform(
                fields,
                lambda entry: make_node(
                    F.concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            F.transform(
                _as_array(value),
                lambda item: make_node(F.concat_ws("", path, F.lit("[]")), item),
            ),
            F.array(parent),
        )

    def expand_level(nodes: Column, _: Column) -> Column:
        return F.flatten(F.transform(nodes, expand_node))

    root = F.array(make_node(F.lit(None), record)).cast(_NODES_TYPE)
    leaves = F.aggregate(F.sequence(F.lit(1), F.lit(max_depth)), root, expand_level)
    non_null_leaves = F.filter(leaves, lambda leaf: ~F.is_variant_null(leaf["value"]))
    paths = F.transform(
        non_null_leaves, lambda leaf: F.coalesce(leaf["path"], F.lit(""))
    )
    return F.sort_array(F.array_distinct(paths))


def _extract_turns(rules: Sequence[TurnRule], value: Column) -> Column:
    return F.concat(*(rule.turns(value) for rule in rules))


def _make_turn(role: Column, texts: Column) -> Column:
    text = F.array_join(F.array_remove(texts, ""), TEXT_SEPARATOR)
    return F.array(F.struct(role.alias("role"), text.alias("text")))


def _make_turn_if_nonempty(role: Column, texts: Column) -> Column:
    return F.when(F.size(texts) > 0, _make_turn(role, texts)).otherwise(F.array())


def _extract_strings(value: Column, paths: Sequence[str]) -> Column:
    """Return the scalar values at `paths` as an array of strings, in order."""

    def extract_path(parent: Column, path: str) -> Column:
        name, array_marker, rest = path.removeprefix(".").partition("[]")
        if array_marker:
            return F.flatten(
                F.transform(
                    _get_array(parent, name), lambda item: extract_path(item, rest)
                )
            )
        child = _get_path(parent, name)
        is_scalar = _as_array(child).isNull() & _as_map(child).isNull()
        return F.array(F.when(is_scalar, F.try_variant_get(child, "$", "string")))

    return F.array_compact(F.concat(*(extract_path(value, path) for path in paths)))


def _get_path(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "variant") if path else value


def _get_array(value: Column, path: str) -> Column:
    return F.coalesce(
        _as_array(_get_path(value, path)), F.array().cast("array<variant>")
    )


def _as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _as_map(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")
