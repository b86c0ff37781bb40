"""Syntax metrics of Python source, parsed once per row on the executors.

This is the one Python step of the ranking job. A scalar pandas UDF receives only
the ``code`` column in Arrow batches and returns one struct of counts per row;
every other column stays in the JVM. The executors' own ``ast`` module does the
parsing; text is parsed, never evaluated.

Counting rules:

* complexity: 1 + one per ``if``/``elif``, ``for``, ``while``, conditional
  expression, ``try``, ``except`` clause and ``with`` (async forms, ``match``,
  comprehensions and ``assert`` do not count) + (operands - 1) per ``and``/``or``.
  0 when nothing parsed.
* num_funcs: non-async ``def`` at any depth (a wrapper, see below, included).
* num_params: plain positional parameters (``self`` included; not positional-only,
  keyword-only or starred) of the first non-async ``def`` in breadth-first order,
  else of the first ``lambda``.
* num_calls, num_returns: call expressions and ``return`` statements.
* num_assigns: plain and augmented assignments (not annotated ones or ``:=``).
* num_imports: ``import`` and ``from ... import`` statements.
* doc_len: length of the cleaned module docstring, else of the first non-empty
  docstring of a non-async ``def`` in breadth-first order (class docstrings do not
  count).

Text that does not parse is retried once, indented inside a zero-argument
function; ``parse_status`` tells which case applied: ``empty``, ``ok``,
``wrapped`` or ``failed``.
"""

from __future__ import annotations

import ast
import gc
import sys
import warnings
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRIC_FIELDS = ["complexity", "num_funcs", "num_params", "num_calls", "num_returns",
                 "num_assigns", "num_imports", "doc_len"]

SYNTAX_SCHEMA = T.StructType([
    T.StructField("parse_status", T.StringType()),
    T.StructField("complexity", T.DoubleType()),
    T.StructField("num_funcs", T.LongType()),
    T.StructField("num_params", T.LongType()),
    T.StructField("num_calls", T.LongType()),
    T.StructField("num_returns", T.LongType()),
    T.StructField("num_assigns", T.LongType()),
    T.StructField("num_imports", T.LongType()),
    T.StructField("doc_len", T.LongType()),
])

_BRANCHES = (ast.If, ast.For, ast.While, ast.IfExp, ast.Try, ast.ExceptHandler, ast.With)

#: Fields that hold names, operators or settings, so nothing below them counts.
_PLAIN_FIELDS = {"arg", "asname", "attr", "conversion", "ctx", "id", "is_async", "kind", "kwd_attrs", "level", "module", "name", "names",
                 "op", "ops", "rest", "simple", "tag", "type_comment", "type_ignores"}


class _Parts(dict):
    """For each class of nodes, the fields that lead to more nodes."""

    def __missing__(self, kind: type) -> tuple[str, ...]:
        fields = () if kind is ast.Constant else getattr(kind, "_fields", ())
        self[kind] = parts = tuple(f for f in fields if f not in _PLAIN_FIELDS)
        return parts


def _parse(code: str) -> tuple[ast.Module | None, str]:
    """The syntax tree and how it came about; a method's body alone only parses as the body of a function."""
    if not code:
        return None, "empty"
    with warnings.catch_warnings(action="ignore"):
        for status in ("ok", "wrapped"):
            text = code if status == "ok" else "\n    ".join(["def fragment():", *code.splitlines()])
            try:
                return ast.parse(text), status
            except (SyntaxError, ValueError, RecursionError, MemoryError):
                continue
    return None, "failed"


def metrics_of(code: str | None, parts: dict[type, tuple[str, ...]] | None = None) -> tuple:
    """The parse status and the eight counts of one piece of source text.

    ``parts`` remembers the fields of each class of nodes from one text to the next.
    """
    parts = _Parts() if parts is None else parts
    tree, status = _parse(code or "")
    if tree is None:
        return (status, 0.0, 0, 0, 0, 0, 0, 0, 0)
    kinds: Counter[type] = Counter()
    more_operands = 0
    defs, lambdas = [], []
    level = [tree]
    while level:  # breadth first
        kinds.update(map(type, level))
        below = []
        for node in level:
            kind = node.__class__
            if kind is ast.BoolOp:
                more_operands += len(node.values) - 1
            elif kind is ast.FunctionDef:
                defs.append(node)
            elif kind is ast.Lambda:
                lambdas.append(node)
            for field in parts[kind]:
                value = getattr(node, field)
                if value.__class__ is list:
                    below += value
                elif value is not None:
                    below.append(value)
        level = below
    complexity = float(sum(kinds[kind] for kind in _BRANCHES) + more_operands + 1)
    params = len((defs or lambdas)[0].args.args) if defs or lambdas else 0
    doc = next(filter(None, map(ast.get_docstring, [tree, *defs])), "")
    return (status, complexity, len(defs), params, kinds[ast.Call], kinds[ast.Return], kinds[ast.Assign] + kinds[ast.AugAssign],
            kinds[ast.Import] + kinds[ast.ImportFrom], len(doc))


def _metrics_batch(code: pd.Series) -> pd.DataFrame:
    parts = _Parts()
    collecting = gc.isenabled()
    gc.disable()  # syntax trees hold no cycles, and looking for some takes long
    try:
        rows = [metrics_of(c, parts) for c in code]
    finally:
        if collecting:
            gc.enable()
    return pd.DataFrame(rows, columns=[f.name for f in SYNTAX_SCHEMA.fields])


# Ship this module's parsing code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_syntax_udf = F.pandas_udf(_metrics_batch, returnType=SYNTAX_SCHEMA)


def syntax_struct(code: Column | str) -> Column:
    """A struct column of ``parse_status`` and the eight syntax counts."""
    c = F.col(code) if isinstance(code, str) else code
    return _syntax_udf(c)
