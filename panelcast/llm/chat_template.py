"""Chat template for serialising conversation turns to training text and parsing them back."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that serialises a turn as `opening`, role, `separator`, text and `closing`.

    Control strings are these delimiters plus the `reserved` strings, which a tokenizer may treat as special tokens.
    Within a role or text, they are escaped with a backslash after their first character, as are sequences that already
    look escaped. This prevents turn injection, keeps escaping reversible and leaves all other text unchanged.
    """

    opening: str = "<|role|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        suffixes = [control[1:] for control in self.controls]
        if (
            "\\" in first_chars
            or not all(suffixes)
            or (first_chars | {"\\"}) & set("".join(suffixes))
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and a first that no other place has"
            )
        if sum(a.startswith(b) for a in self.controls for b in self.controls) > len(
            self.controls
        ):
            raise ValueError("no control string may start with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = (
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        lookarounds = (
            rf"(?<={re.escape(control[0])}\\)(?=\\*{re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, rf"\\(?:{'|'.join(lookarounds)})", "")

    def header(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return concat(lit(self.opening), self.escape(role), lit(self.separator))

    def read_turns(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            role = substr(
                substring_index(turn, self.separator, 1), lit(len(self.opening) + 1)
            )
            text = substring_index(turn, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted_text, re.escape(self.closing)), ""), parse_turn
        )
