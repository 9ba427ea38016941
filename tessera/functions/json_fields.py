"""Taking single fields out of JSON objects that are kept as text."""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

_BETWEEN = re.compile(r"[\s,:]*")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def top_level(text: str) -> dict[str, str] | None:
    """The JSON text of each value in a JSON object, by key; None for any other text.

    Of a key that is there twice the last value counts.
    """
    # Numbers stay text: only their spelling is needed, however many digits they have.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)
    try:
        if not isinstance(decoder.decode(text), dict):
            return None
    except (ValueError, RecursionError):
        return None
    values, at = {}, text.index("{") + 1
    while text[at := _BETWEEN.match(text, at).end()] != "}":
        key, at = decoder.raw_decode(text, at)
        start = _BETWEEN.match(text, at).end()
        _, at = decoder.raw_decode(text, start)
        values[key] = text[start:at]
    return values


def _plain(value: str | None) -> str | None:
    """A JSON value as a column holds it: strings without quotes, null as NULL, all else as written."""
    if value is None or value == "null":
        return None
    # A lone half of a surrogate pair is no character that a column could hold.
    return json.loads(value).encode("utf-8", "replace").decode() if value[0] == '"' else value


def taken_fields(column: Column | str, fields: list[str]) -> Column:
    """Take ``fields`` out of JSON objects: a struct of ``rest`` and one text for each field, ``f0``, ``f1``...

    ``rest`` is NULL where no field is left, and else the text as it was where none was taken.
    """
    # Ship this module's code with the tasks, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    names = [f"f{i}" for i in range(len(fields))]

    def take(text: str | None) -> tuple:
        held = None if text is None else top_level(text)
        if held is None or held and not held.keys() & set(fields):
            return (text, *[None] * len(fields))
        rest = ", ".join(f"{json.dumps(k)}: {v}" for k, v in held.items() if k not in fields)
        return (f"{{{rest}}}" if rest else None, *[_plain(held.get(f)) for f in fields])

    @F.pandas_udf(", ".join(f"{n} string" for n in ["rest", *names]))
    def taken(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([take(t) for t in texts], columns=["rest", *names], dtype=object)

    return taken(column)
