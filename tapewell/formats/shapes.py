"""Record layouts shared by the auxiliary segments.

Field names are generic: the segment name indicates what `code` and `amount` represent.
"""

from tapewell.formats.layout import DigitString, Layout, PackedDecimal, Segment, Text

CODED_AMOUNT = Layout(
    "amount", (DigitString("code", 2, 4), PackedDecimal("amount", 4, 9))
)


def remark_layout(record_length: int) -> Layout:
    """Build a layout with one text field spanning the rest of the record after the segment key."""
    return Layout("remark", (Text("remark", 2, record_length, stripped=True),))


def auxiliary_segment(
    key: str, name: str, parent: str | None, *layouts: Layout
) -> Segment:
    """Build a segment with no table. Each record uses the first matching layout, falling back to the last."""
    return Segment(key, name, parent, layouts[-1].fields, layouts=layouts)
