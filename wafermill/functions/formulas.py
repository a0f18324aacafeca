"""Test item formulas as column expressions.

A formula is built from ``$value``, numbers, ``+ - * /``, parentheses,
``abs(...)``, ``log10(...)`` and choices ``condition ? a : b`` with the
precedence of C. It is read once, whatever the number of readings; the
result is an ordinary column expression that runs inside generated code.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DEPTH = 60  # parentheses and signs inside one another; deeper formulas count as unsupported

_PART = re.compile(r"[ \t]*(\$value|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|abs|log10|[=!<>]=|[-+*/()?:<>])")
_COMPARE = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}
_ARITHMETIC = {"+": operator.add, "-": operator.sub, "*": operator.mul, "/": F.try_divide}
_FUNCTIONS = {"abs": F.abs, "log10": F.log10}


class _Unsupported(Exception):
    pass


@dataclass
class Formula:
    """A formula's form, equal for formulas that differ in their numbers only, and those numbers in order."""

    form: tuple
    numbers: list[float] = field(default_factory=list)


def parse_formula(text: str) -> Formula | None:
    """Read a formula; None when it isn't of the supported kind. An empty one gives the value itself."""
    if not text.strip(" \t"):
        return Formula(("$value",))
    parts, at, end = [], 0, len(text.rstrip(" \t"))
    while at < end:
        found = _PART.match(text, at)
        if not found:
            return None
        parts.append(found[1])
        at = found.end()
    reader = _Reader(parts)
    try:
        form = reader.choice()
        if reader.next is not None or form[0] in _COMPARE:
            return None
    except _Unsupported:
        return None
    return Formula(form, reader.numbers)


class _Reader:
    """Reads parts by precedence. A comparison is a result of its own kind, which only a choice can use."""

    def __init__(self, parts: list[str]):
        self.parts, self.at, self.depth, self.numbers = parts, 0, 0, []

    @property
    def next(self) -> str | None:
        return self.parts[self.at] if self.at < len(self.parts) else None

    def take(self, *allowed: str) -> str:
        part = self.next
        if part is None or (allowed and part not in allowed):
            raise _Unsupported
        self.at += 1
        return part

    def number(self, form: tuple) -> tuple:
        if form[0] in _COMPARE:
            raise _Unsupported
        return form

    def choice(self) -> tuple:
        self.depth += 1
        if self.depth > MAX_DEPTH:
            raise _Unsupported
        out = self.chain(("+", "-"), lambda: self.chain(("*", "/"), self.signed))
        if self.next in _COMPARE:
            sign = self.take()
            out = (sign, self.number(out), self.number(self.chain(("+", "-"), lambda: self.chain(("*", "/"), self.signed))))
        if self.next == "?":
            if out[0] not in _COMPARE:
                raise _Unsupported
            self.take()
            chosen = self.number(self.choice())
            self.take(":")
            out = ("?", out, chosen, self.number(self.choice()))
        self.depth -= 1
        return out

    def chain(self, signs: tuple[str, ...], operand) -> tuple:
        out = operand()
        while self.next in signs:
            sign = self.take()
            out = (sign, self.number(out), self.number(operand()))
        return out

    def signed(self) -> tuple:
        minus = 0
        while self.next == "-":
            self.take()
            minus += 1
        if minus > MAX_DEPTH:
            raise _Unsupported
        out = self.single()
        for _ in range(minus):
            out = ("negative", self.number(out))
        return out

    def single(self) -> tuple:
        part = self.take()
        if part == "$value":
            return (part,)
        if part[0].isdigit() or part[0] == ".":
            self.numbers.append(float(part))
            return ("number", len(self.numbers) - 1)
        if part in _FUNCTIONS:
            self.take("(")
            out = (part, self.number(self.choice()))
        elif part == "(":
            out = self.choice()
        else:
            raise _Unsupported
        self.take(")")
        return out


def formula_column(form: tuple, value: Column, numbers: Column) -> Column:
    """The result of a form for ``value``, with its numbers in the array column ``numbers``.

    Null when an evaluated step isn't finite. Sums, products and functions
    hand such a step on to the result, where it shows. Division and
    comparison could hide it, so what they depend on is checked as well.
    """
    result, checks = _translate(form, value, numbers)
    return F.when(_add([*checks, result * 0]) == 0, result)


def _add(checks: list[Column]) -> Column:
    """0 if all checked numbers are finite; otherwise NaN or null."""
    total = F.lit(0.0)
    for check in checks:
        total = total + check
    return total


def _translate(form: tuple, value: Column, numbers: Column) -> tuple[Column, list[Column]]:
    kind, *parts = form
    if kind == "$value":
        return value, []
    if kind == "number":
        return F.get(numbers, F.lit(parts[0])), []
    if kind == "?":
        (sign, *compared), *branches = parts
        (left, left_checks), (right, right_checks) = (_translate(p, value, numbers) for p in compared)
        (yes, yes_checks), (no, no_checks) = (_translate(p, value, numbers) for p in branches)
        test = _COMPARE[sign](left, right)
        checks = [*left_checks, *right_checks, left * 0, right * 0]
        if yes_checks or no_checks:
            checks.append(F.when(test, _add(yes_checks)).otherwise(_add(no_checks)))
        return F.when(test, yes).otherwise(no), checks
    done = [_translate(p, value, numbers) for p in parts]
    columns, checks = [c for c, _ in done], [c for _, own in done for c in own]
    if kind == "negative":
        return -columns[0], checks
    if kind in _FUNCTIONS:
        return _FUNCTIONS[kind](columns[0]), checks
    if kind == "/":
        checks.append(columns[1] * 0)
    return _ARITHMETIC[kind](*columns), checks
