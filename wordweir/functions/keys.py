"""How offsets and word counters are named and written in the two kinds of store."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordweir.functions import ColumnOrName, column

# Stored numbers are plain ASCII digits, limited in length to avoid overflow. Whitespace is not trimmed.
_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"
_PARTITION_PATTERN = r"\A(0|[1-9][0-9]{0,8})\z"


@dataclass(frozen=True)
class OffsetKeyLayout:
    """An offset key format: ``<root><group><infix><topic><separator><partition>``."""

    name: str
    root: str
    infix: str
    separator: str

    def group_prefix(self, group: str) -> str:
        """Return the prefix shared by all offset keys of a consumer group."""
        return f"{self.root}{group}{self.infix}"

    def topic_key(
        self, group: ColumnOrName = "group_id", topic: ColumnOrName = "topic"
    ) -> Column:
        """Build the part of an offset key before its last separator."""
        return F.concat(F.lit(self.root), group, F.lit(self.infix), topic)

    def offset_key(self, group: ColumnOrName = "group_id") -> Column:
        """Build a group's offset key from the row's ``topic`` and ``partition_id``."""
        return F.concat(
            self.topic_key(group),
            F.lit(self.separator),
            F.col("partition_id").cast("string"),
        )

    def suffix(self, key: ColumnOrName) -> Column:
        """Return the substring after the last separator, or the whole key if it has none."""
        return F.substring_index(key, self.separator, -1)

    def parent(self, key: ColumnOrName) -> Column:
        """Return the substring before the last separator, or an empty string if the key has none."""
        return F.left(key, F.length(key) - F.length(self.suffix(key)) - 1)

    @property
    def pattern(self) -> str:
        """Regex that matches a full offset key and captures its group, topic and partition segments."""
        segment = f"([^{self.separator}]+)"
        return rf"\A{re.escape(self.root)}{segment}{re.escape(self.infix)}{segment}{self.separator}{segment}\z"


# These key formats are a contract between consumers and the readers of their stores:
# <group>:<topic>:<partition>, /consumers/<group>/offsets/<topic>/<partition> and wordcount:<word>.
KEY_LAYOUT = OffsetKeyLayout("key", root="", infix=":", separator=":")
PATH_LAYOUT = OffsetKeyLayout(
    "path", root="/consumers/", infix="/offsets/", separator="/"
)
COUNTER_PREFIX = "wordcount:"

LAYOUTS = {layout.name: layout for layout in (KEY_LAYOUT, PATH_LAYOUT)}


def offset_key_for_row_layout() -> Column:
    """Build the offset key in the format given by the ``layout`` column, or null for an unknown layout."""
    return F.coalesce(
        *(
            F.when(F.col("layout") == name, layout.offset_key())
            for name, layout in LAYOUTS.items()
        )
    )


def ancestors(path: ColumnOrName) -> Column:
    """Return all ancestor paths of a node: ``/a/b/c`` gives ``/a`` and ``/a/b``."""
    depth = F.size(F.split(path, "/"))
    levels = F.filter(
        F.sequence(F.lit(1), depth), lambda level: (level > 1) & (level < depth)
    )
    return F.transform(
        levels,
        lambda level: F.call_function(
            "substring_index", column(path), F.lit("/"), level
        ),
    )


def counter_key(word: ColumnOrName) -> Column:
    """Build the counter key for a word."""
    return F.concat(F.lit(COUNTER_PREFIX), word)


def is_counter_key(key: ColumnOrName) -> Column:
    """Check whether a flat store key is a counter. Counter keys are never offset keys, even if the format matches."""
    return column(key).startswith(COUNTER_PREFIX)


def extract_counter_word(key: ColumnOrName) -> Column:
    """Extract the word from a counter key. The prefix is stripped by length because words may contain colons."""
    return F.substr(key, F.lit(len(COUNTER_PREFIX) + 1))


def as_number(text: ColumnOrName) -> Column:
    """Parse a stored offset or counter as a long. Return null unless it is 1 to 18 ASCII digits."""
    return F.when(column(text).rlike(_NUMBER_PATTERN), column(text).try_cast("long"))


def as_partition(text: ColumnOrName) -> Column:
    """Parse a partition ID as an int. Return null unless it is 1 to 9 ASCII digits without zero padding."""
    return F.when(column(text).rlike(_PARTITION_PATTERN), column(text).try_cast("int"))
