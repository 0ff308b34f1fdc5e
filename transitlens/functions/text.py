"""Text expressions: stop names, trip names, title case and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens import presets


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_light_rail_stop(name) -> Column:
    """Every occurrence of ``' Light Rail'`` removed (case-sensitive)."""
    return F.replace(_col(name), F.lit(presets.LIGHT_RAIL_SUFFIX), F.lit(""))


def clean_ferry_stop(name) -> Column:
    """The text before the first ``' Wharf'``, or all of it when absent."""
    return F.substring_index(_col(name), presets.FERRY_SUFFIX, 1)


def clean_stop_name(mode, name) -> Column:
    """Mode-specific stop cleaning; rail and bus names pass unchanged."""
    mode = _col(mode)
    return (
        F.when(mode == "light_rail", clean_light_rail_stop(name))
        .when(mode == "ferry", clean_ferry_stop(name))
        .otherwise(_col(name))
    )


def stop_name_from_description(description) -> Column:
    """Bus stop name from ``'<stand> - <name>, <suburb>'``.

    Takes the text before the first comma, then everything after its first
    ``' - '``; null when that text has no ``' - '``.
    """
    head = F.substring_index(_col(description), ",", 1)
    at = F.instr(head, " - ")
    return F.when(at > 0, head.substr(at + 3, F.length(head))).otherwise(F.lit(None).cast("string"))


def shorten_trip_name(trip_key, line) -> Column:
    """Short display id of metro and numbered ferry trips.

    Metro (line ``M1``) ids ending ``:1000`` keep characters 10 to 16.  Ferries
    on ``F`` plus one digit keep the first ``-`` token, a dash, and the last
    ``.`` token of the last ``-`` token (``AB-12-x.y.7`` gives ``AB-7``).
    Everything else is unchanged.
    """
    key, line = _col(trip_key), _col(line)
    ferry = F.concat(
        F.substring_index(key, "-", 1),
        F.lit("-"),
        F.substring_index(F.substring_index(key, "-", -1), ".", -1),
    )
    return (
        F.when((line == "M1") & key.endswith(":1000"), F.substring(key, 10, 7))
        .when(line.rlike("^F[0-9]$"), ferry)
        .otherwise(key)
    )


def title_case(text) -> Column:
    """Lower-case, then capitalise every letter that starts the text or
    follows a character other than an ASCII letter, digit or underscore.

    ``BRIGHTON-LE-SANDS`` gives ``Brighton-Le-Sands`` and ``O'CONNELL`` gives
    ``O'Connell`` (``initcap`` only splits on spaces).
    """
    pieces = F.split(F.lower(_col(text)), r"(?<![A-Za-z0-9_])(?=\p{L})", -1)
    caps = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(_col(text).isNotNull(), F.array_join(caps, ""))


def direction_label(direction) -> Column:
    """Rider wording of a direction; unknown values pass through."""
    d = _col(direction)
    expr = None
    for raw, label in presets.DIRECTION_LABELS.items():
        expr = F.when(d == raw, F.lit(label)) if expr is None else expr.when(d == raw, F.lit(label))
    return expr.otherwise(d)


def mode_name(mode) -> Column:
    """Display name of a mode."""
    m = _col(mode)
    expr = None
    for raw, label in presets.MODE_NAMES.items():
        expr = F.when(m == raw, F.lit(label)) if expr is None else expr.when(m == raw, F.lit(label))
    return expr


def load_label(load) -> Column:
    """``0-20`` for an empty vehicle, otherwise the load as decimal text."""
    load = _col(load)
    return F.when(load == 0, F.lit(presets.LOWEST_RANGE)).otherwise(load.cast("string"))


def delta_label(delta) -> Column:
    """Signed change: ``+`` before positive values."""
    delta = _col(delta)
    return F.when(delta > 0, F.concat(F.lit("+"), delta.cast("string"))).otherwise(delta.cast("string"))
