"""Classes for declaring tape formats and their segments and fields.

Layouts are declarative. Decoding, encoding, table schemas and corruption repair are all derived from them,
so adding a field takes a single line in the format definition.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tapewell.functions import codecs
from tapewell.functions.dates import date_from_digits
from tapewell.functions.sql_text import identifier
from tapewell.functions.text import is_digits, strip


@dataclass(frozen=True)
class Field(ABC):
    """A fixed-width field at the zero-based byte range `[start, end)` of a record."""

    name: str
    start: int
    end: int
    data_type: ClassVar[DataType]

    @property
    def width(self) -> int:
        return self.end - self.start

    @property
    def raw_sql(self) -> str:
        """SQL expression that extracts the field's bytes from the `record` column."""
        return f"substring(record, {self.start + 1}, {self.width})"

    def raw(self) -> Column:
        return F.expr(self.raw_sql)

    def read(self) -> Column:
        """Decode the field from the `record` column, aliased to the field name."""
        return self._decode(self.raw_sql).alias(self.name)

    def write(self) -> Column:
        """Encode the column named after this field as exactly `width` bytes."""
        return self._encode(identifier(self.name))

    def is_sound(self) -> Column:
        """Check whether the field's bytes are valid for its type."""
        return self.read().isNotNull()

    @abstractmethod
    def _decode(self, raw: str) -> Column: ...

    @abstractmethod
    def _encode(self, value: str) -> Column: ...


@dataclass(frozen=True)
class Text(Field):
    """EBCDIC text. Padding is preserved unless `stripped` is set."""

    stripped: bool = False
    data_type = StringType()

    def is_sound(self) -> Column:
        return F.lit(True)

    def _decode(self, raw: str) -> Column:
        text = codecs.decode_text(raw)
        return strip(text) if self.stripped else text

    def _encode(self, value: str) -> Column:
        return codecs.encode_text(value, self.width)


@dataclass(frozen=True)
class DigitString(Text):
    """Text that is expected to contain only digits."""

    def is_sound(self) -> Column:
        return is_digits(self.read(), self.width)


@dataclass(frozen=True)
class DateField(Text):
    """A date in CCYYMMDD format. All zeros means unset and decodes to null, as does any invalid date."""

    earliest_year: int = 1800
    data_type = DateType()

    def is_sound(self) -> Column:
        return self.read().isNotNull() | (
            codecs.decode_text(self.raw_sql) == "0" * self.width
        )

    def _decode(self, raw: str) -> Column:
        return date_from_digits(codecs.decode_text(raw), self.earliest_year)

    def _encode(self, value: str) -> Column:
        return codecs.encode_text(
            f"coalesce(date_format({value}, 'yyyyMMdd'), '00000000')", self.width
        )


@dataclass(frozen=True)
class PackedDecimal(Field):
    """A packed-decimal (COMP-3) integer."""

    data_type = LongType()

    def _decode(self, raw: str) -> Column:
        return codecs.decode_packed(raw)

    def _encode(self, value: str) -> Column:
        return codecs.encode_packed(value, self.width)


@dataclass(frozen=True)
class ZonedDecimal(Field):
    """A zoned-decimal number with `scale` implied decimal places, stored with its sign inverted if `negated`."""

    scale: int = 0
    negated: bool = False
    data_type = DoubleType()

    def _decode(self, raw: str) -> Column:
        decoded = codecs.decode_zoned(raw, self.scale)
        # Subtracting from zero, unlike unary minus, never gives -0.0.
        return 0.0 - decoded if self.negated else decoded

    def _encode(self, value: str) -> Column:
        return codecs.encode_zoned(
            f"-{value}" if self.negated else value, self.width, self.scale
        )


SEGMENT_KEY = Text("seg_key", 0, 2)


@dataclass(frozen=True)
class Layout:
    """Ordered fields that cover an entire record except its segment key and filler."""

    name: str
    fields: tuple[Field, ...]

    def fits(self) -> Column:
        """Check whether `record` matches this layout: all fields are valid and only spaces follow the last one."""
        is_match = codecs.is_filler(F.substr("record", F.lit(self.fields[-1].end + 1)))
        for field in self.fields:
            is_match &= field.is_sound()
        return is_match


@dataclass(frozen=True)
class Segment:
    """A record type in a tape's hierarchy.

    `parent` is the parent segment's key. `identity` names the text fields that descendants inherit,
    since child records do not store foreign keys. A segment with a `table` is decoded into that
    table when the tape is loaded; auxiliary segments define `layouts` instead.
    """

    key: str
    name: str
    parent: str | None = None
    fields: tuple[Field, ...] = ()
    identity: tuple[str, ...] = ()
    table: str | None = None
    layouts: tuple[Layout, ...] = ()

    def __post_init__(self) -> None:
        # A numeric field can decode to null, which would make child records inherit the previous parent's value.
        if not all(isinstance(field, Text) for field in self.identity_fields):
            raise ValueError(f"segment {self.key!r}: identity fields must be text")

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def identity_fields(self) -> list[Field]:
        return [self.field(name) for name in self.identity]

    @property
    def extent(self) -> int:
        """The minimum record length, in bytes, needed to hold the segment key and all fields."""
        return max(field.end for field in (SEGMENT_KEY, *self.fields))

    def extended(self, *fields: Field) -> "Segment":
        """Return a copy of this segment with `fields` appended."""
        return replace(self, fields=self.fields + fields)


@dataclass(frozen=True)
class TapeFormat:
    """The format of a tape of fixed-length records, each prefixed with its segment key."""

    name: str
    record_length: int
    root_key: str
    segments: tuple[Segment, ...]

    def __post_init__(self) -> None:
        if len(set(self.keys)) < len(self.keys):
            raise ValueError(f"{self.name}: a segment key is declared twice")
        for segment in self.segments:
            if segment.parent is not None and segment.parent not in self.keys:
                raise ValueError(
                    f"{self.name}: segment {segment.key!r} has an undeclared parent"
                )
            if segment.extent > self.record_length:
                raise ValueError(
                    f"{self.name}: segment {segment.key!r} is longer than a record"
                )

    @property
    def tape_name(self) -> str:
        return f"{self.name}_tape"

    @property
    def keys(self) -> list[str]:
        return [segment.key for segment in self.segments]

    @property
    def root(self) -> Segment:
        return self.segment(self.root_key)

    @property
    def tables(self) -> dict[str, Segment]:
        """The segments decoded during a load, keyed by table name."""
        return {segment.table: segment for segment in self.segments if segment.table}

    def segment(self, key: str) -> Segment:
        return {segment.key: segment for segment in self.segments}[key]

    def ancestors(self, segment: Segment) -> list[Segment]:
        """Return the segment's ancestors, ordered from root to parent."""
        if segment.parent is None:
            return []
        parent = self.segment(segment.parent)
        return [*self.ancestors(parent), parent]

    def ancestors_of_any(self, segments: Iterable[Segment]) -> list[Segment]:
        """Return the distinct ancestors of `segments`, with parents ordered before their children."""
        return list(
            dict.fromkeys(
                ancestor for segment in segments for ancestor in self.ancestors(segment)
            )
        )

    def inherited_fields(self, segment: Segment) -> list[Field]:
        return [
            field
            for ancestor in self.ancestors(segment)
            for field in ancestor.identity_fields
        ]

    def schema(self, segment: Segment) -> StructType:
        """Return the segment's decoded schema: inherited fields followed by its own."""
        fields = (*self.inherited_fields(segment), *segment.fields)
        return StructType(
            [StructField(field.name, field.data_type) for field in fields]
        )
