"""Compile regular expressions into trigram queries that every matching text must satisfy (Cox, 2012).

Trigrams use a reduced, case-insensitive alphabet with one symbol each for digits, whitespace and characters outside
printable ASCII. This keeps queries small for character classes such as ``[0-9a-f]``.
"""

import re
import string
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

SYMBOL_BITS = 6

_ALPHABET = [
    *(letter + letter.upper() for letter in string.ascii_lowercase),
    *string.punctuation,
]
_ALPHABET += [string.digits, string.whitespace]
_OTHER_SYMBOL = len(_ALPHABET)
# Maps the first byte of a UTF-8 character to its symbol.
BYTE_TO_SYMBOL = [
    next((i for i, chars in enumerate(_ALPHABET) if chr(byte) in chars), _OTHER_SYMBOL)
    for byte in range(256)
]

_CATEGORIES = {
    syntax.CATEGORY_DIGIT.name: string.digits,
    syntax.CATEGORY_SPACE.name: string.whitespace,
    syntax.CATEGORY_WORD.name: string.ascii_letters + string.digits + "_",
}
_MAX_ALTERNATIVES = 400
_UNROLLED_COPIES = 3

# The possible last two symbols of a partial match. A shorter suffix means the preceding symbols are unknown.
Suffixes = frozenset[tuple[int, ...]]
_UNKNOWN_SUFFIXES: Suffixes = frozenset({()})


class TrigramQuery(NamedTuple):
    """A boolean query: the AND of ``parts`` if ``needs_all``, otherwise their OR. Parts are trigrams or subqueries."""

    needs_all: bool
    parts: frozenset

    @classmethod
    def of_pattern(cls, pattern: str) -> "TrigramQuery":
        """Build a query satisfied by every text that contains a match for ``pattern``, compiled with ``re.ASCII``."""
        return _compile_sequence(_parser.parse(pattern, re.ASCII), _UNKNOWN_SUFFIXES)[0]

    @property
    def admits_everything(self) -> bool:
        return self.needs_all and not self.parts

    def trigrams(self) -> set[int]:
        return {
            gram
            for part in self.parts
            for gram in ([part] if isinstance(part, int) else part.trigrams())
        }

    def evaluate(self, get_postings: Callable[[int], int], all_docs: int) -> int:
        """Return the bitmap of matching documents. Postings and ``all_docs`` are bitmaps with one bit per document."""
        bitmaps = (
            (
                get_postings(part)
                if isinstance(part, int)
                else part.evaluate(get_postings, all_docs)
            )
            for part in self.parts
        )
        return (
            reduce(and_, bitmaps, all_docs)
            if self.needs_all
            else reduce(or_, bitmaps, 0)
        )


def trigram(first, second, third):
    """Pack three symbols into an integer trigram id. Also works element-wise on arrays."""
    return (first << SYMBOL_BITS | second) << SYMBOL_BITS | third


def _all_of(queries: Iterable[TrigramQuery] = ()) -> TrigramQuery:
    flattened = (
        query.parts if query.needs_all or len(query.parts) == 1 else [query]
        for query in queries
    )
    return TrigramQuery(True, frozenset().union(*flattened))


def _compile_sequence(
    items: Iterable[tuple], suffixes: Suffixes
) -> tuple[TrigramQuery, Suffixes]:
    """Compile a sequence of regex items preceded by ``suffixes``, returning its query and the updated suffixes."""
    queries = []
    for opcode, argument in items:
        query, suffixes = _compile_item(opcode, argument, suffixes)
        queries.append(query)
    return _all_of(queries), suffixes


def _compile_item(
    opcode, argument, suffixes: Suffixes
) -> tuple[TrigramQuery, Suffixes]:
    match opcode:
        case syntax.LITERAL | syntax.NOT_LITERAL | syntax.ANY:
            return _compile_character(
                _char_class_symbols([(opcode, argument)]), suffixes
            )
        case syntax.IN:
            return _compile_character(_char_class_symbols(argument), suffixes)
        case syntax.BRANCH:
            queries, branch_suffixes = zip(
                *(_compile_sequence(branch, suffixes) for branch in argument[1])
            )
            matches_all = any(query.admits_everything for query in queries)
            return (
                _all_of() if matches_all else TrigramQuery(False, frozenset(queries))
            ), frozenset().union(*branch_suffixes)
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return _compile_sequence(argument[3], suffixes)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _compile_repeat(*argument, suffixes)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _all_of(), suffixes
    return _all_of(), _UNKNOWN_SUFFIXES


def _compile_repeat(
    min_repeats: int, max_repeats: int, body: Iterable[tuple], suffixes: Suffixes
) -> tuple[TrigramQuery, Suffixes]:
    """Unroll the first required repetitions into a query. Later repetitions only extend the set of suffixes."""
    n_repeats = min(min_repeats, _UNROLLED_COPIES)
    query, suffixes = _compile_sequence(list(body) * n_repeats, suffixes)
    while (
        n_repeats < max_repeats
        and not (next_suffixes := _compile_sequence(body, suffixes)[1]) <= suffixes
    ):
        n_repeats = n_repeats + 1
        suffixes = suffixes | next_suffixes
    return query, suffixes


def _compile_character(
    symbols: set[int], suffixes: Suffixes
) -> tuple[TrigramQuery, Suffixes]:
    if len(suffixes) * len(symbols) > _MAX_ALTERNATIVES:
        suffixes = _UNKNOWN_SUFFIXES
    ngrams = [(*suffix, symbol) for suffix in suffixes for symbol in symbols]
    all_complete = all(len(ngram) == 3 for ngram in ngrams)
    query = (
        TrigramQuery(False, frozenset(trigram(*ngram) for ngram in ngrams))
        if all_complete
        else _all_of()
    )
    return query, frozenset(ngram[-2:] for ngram in ngrams)


def _char_class_symbols(members: Iterable[tuple]) -> set[int]:
    """Return the symbols a character class can match, or all symbols if the class is negated."""
    char_codes = []
    for opcode, argument in members:
        if opcode is syntax.LITERAL:
            char_codes.append(min(argument, 255))
        elif opcode is syntax.RANGE:
            char_codes += range(min(argument[0], 255), min(argument[1], 255) + 1)
        elif opcode is syntax.CATEGORY and argument.name in _CATEGORIES:
            char_codes += _CATEGORIES[argument.name].encode()
        else:
            return set(BYTE_TO_SYMBOL)
    return {BYTE_TO_SYMBOL[code] for code in char_codes}
