"""A language-agnostic lexer for assignments in source code and configuration files, with constant folding.

It recognizes ``name = value``, ``name: type = value``, ``name := value``, ``"name": value``, ``'name' => value``,
``table["name"] = value`` and ``<name>value</name>``, including inside prose and other strings. A value consists of
one or more terms: quoted or unquoted literals, and previously assigned names. Runtime is linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""<(?P<tag>{_NAME})>(?=[^<>\n]*+</)
    | (?<![\w.-]) -{{0,2}} (?P<name>{_NAME}) ["']? \]? [ \t]*+
      (?: :[ \t]++ &?[A-Za-z][\w.\[\]]*+ [ \t]++ = | := | => | = | :(?!//|:) ) (?!=)""",
    re.VERBOSE,
)
_TERM = re.compile(
    r"""[ \t]*+ (?:\(\s*+)?
    (?: (?P<prefix>[rbufRBUF]{0,2})
        (?: (?P<fence>\"{3}|'{3}) (?P<block>(?s:.*?)) (?P=fence)
          | (?P<quote>["'`]) (?P<quoted>(?:\\.|(?!(?P=quote)).)*+) (?P=quote) )
      | (?P<bare> (?:\$\{[\w.-]++\}|[^\s,;&"'`<>(){}\[\]=])++ =*+ ) (?P<call>[(\[])? )""",
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\.\.?(?=[ \t]*["'$])|\|\|)\s*+|(?<=["'])[ \t]++(?=["'])"""
)
_VARIABLE = re.compile(r"\$\{([\w.-]++)\}|\$([A-Za-z_]\w*+)")
_FORMAT_FIELD = re.compile(r"\{([A-Za-z_][\w.]*+)\}")
# Cap the folded length, which grows exponentially if a constant is repeatedly concatenated with itself.
_MAX_VALUE_LENGTH = 2**31 - 1


@dataclass
class Assignment:
    """A parsed assignment: its name, the spans of the literals in its value, and the assignments it references.

    ``length`` and ``alphabet`` describe the value after those references are resolved.
    """

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[Assignment] = field(default_factory=list, repr=False)
    length: int = 0
    alphabet: frozenset[int] = frozenset()
    quoted: bool = False

    def add_literal(self, text: str, start: int, end: int, quoted: bool) -> None:
        """Append the literal ``text[start:end]`` to the value."""
        if start < end:
            self.literals.append((start, end))
            self._extend(end - start, frozenset(text[start:end].encode()), quoted)

    def add_source(self, source: Assignment) -> None:
        """Append the value of a referenced assignment."""
        self.sources.append(source)
        self._extend(source.length, source.alphabet, source.quoted)

    def _extend(self, length: int, alphabet: frozenset[int], quoted: bool) -> None:
        self.length = min(self.length + length, _MAX_VALUE_LENGTH)
        self.alphabet = self.alphabet | alphabet if self.alphabet else alphabet
        self.quoted |= quoted


def parse_assignments(text: str) -> list[Assignment]:
    """Parse all assignments in the text, resolving each referenced name to its most recent prior assignment."""
    return (
        list(_lex(text, 0, len(text), {}))
        if "=" in text or ":" in text or "</" in text
        else []
    )


def _lex(
    text: str, position: int, end: int, symbol_table: dict[str, Assignment]
) -> Iterator[Assignment]:
    while target := _TARGET.search(text, position, end):
        assignment = Assignment(target["tag"] or target["name"])
        position = target.end()
        while term := _TERM.match(text, position, end):
            if term["call"]:
                position = term.end()
                break
            start, stop = max(term.span(group) for group in ("block", "quoted", "bare"))
            _add_term(assignment, text, term, start, stop, symbol_table)
            if not term["bare"]:
                yield from _lex(text, start, stop, symbol_table)
            concat_op = _CONCAT_OPERATOR.match(text, term.end(), end)
            position = (concat_op or term).end()
            if not concat_op:
                break
        symbol_table[assignment.name] = assignment
        yield assignment


def _add_term(
    assignment: Assignment,
    text: str,
    term: re.Match,
    start: int,
    stop: int,
    symbol_table: dict[str, Assignment],
) -> None:
    """Append a term's literals and resolved references to the assignment. Unresolved variables are skipped."""
    operands = (term["bare"] or "").split("+")
    if all(operand in symbol_table for operand in operands):
        for operand in operands:
            assignment.add_source(symbol_table[operand])
        return
    quoted = not term["bare"]
    term_span = (start, stop)
    for variable in (
        _FORMAT_FIELD if "f" in (term["prefix"] or "").lower() else _VARIABLE
    ).finditer(text, start, stop):
        source = symbol_table.get(variable[variable.lastindex])
        # Treat an unresolved, unbraced $name inside a longer string as a literal: it is more likely part of a password.
        if source or variable[1] or variable.span() == term_span:
            assignment.add_literal(text, start, variable.start(), quoted)
            start = variable.end()
        if source:
            assignment.add_source(source)
    assignment.add_literal(text, start, stop, quoted)
