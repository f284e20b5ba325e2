"""Load the DuckDB reference queries in `sql/`, which compute each query's result independently of Spark."""

import re
from importlib.resources import files

from tapewell.formats import TAPE_FORMATS
from tapewell.functions.codecs import CODE_PAGE

_STATEMENTS = files("tapewell.queries") / "sql"
_CODE_POINTS = repr(
    bytes(range(256)).decode(CODE_PAGE).encode("latin-1").hex(" ").upper()
)
_SEGMENT_NAMES = ", ".join(
    repr((tape_format.tape_name, segment.key, segment.name))
    for tape_format in TAPE_FORMATS
    for segment in tape_format.segments
)


def has_sql(name: str) -> bool:
    return (_STATEMENTS / f"{name}.sql").is_file()


def load_sql(name: str, *args: str) -> str:
    """Load the named SQL template and render it as an executable statement.

    `{{other a b}}` includes the template `other`, with `a` and `b` substituted for its `$1` and `$2`.
    `$CODE_POINTS` expands to a string of the hexadecimal code points that the 256 byte values decode to.
    `$SEGMENT_NAMES` expands to (tape, key, name) rows.
    """
    sql = (_STATEMENTS / f"{name}.sql").read_text(encoding="utf-8")
    sql = sql.replace("$CODE_POINTS", _CODE_POINTS).replace(
        "$SEGMENT_NAMES", _SEGMENT_NAMES
    )
    sql = re.sub(r"\$(\d)", lambda match: args[int(match[1]) - 1], sql)
    return re.sub(r"\{\{(.+?)\}\}", lambda match: load_sql(*match[1].split()), sql)
