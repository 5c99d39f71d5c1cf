"""Parse SPDX licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0 AND BSD-3-Clause)``."""

import re
from collections.abc import Callable, Iterable

AND, OR, WITH = "and", "or", "with"

_PRECEDENCE = {OR: 1, AND: 2, WITH: 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)")


def leading_tokens(text: str) -> list[str]:
    """Return the lowercased leading tokens of a text, stopping at an invalid character or a missing operator."""
    text, tokens, end = text.lower(), [], 0
    while match := _TOKEN.match(text, end):
        after_operand = (
            bool(tokens) and tokens[-1] != "(" and tokens[-1] not in _PRECEDENCE
        )
        if after_operand and match[1] != ")" and match[1] not in _PRECEDENCE:
            break
        tokens.append(match[1])
        end = match.end()
    return tokens


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert an expression to postfix with the shunting-yard algorithm. WITH binds tightest, then AND, then OR.

    Raises ``ValueError`` if the expression is malformed. WITH must join a single licence and a single exception.
    """
    output = []
    operators = []
    expects_operand = True
    previous = None
    for token in tokens:
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise ValueError(f"'{token}' is out of place.")
        if (
            (previous, token) in ((")", WITH), (WITH, "("))
            or token == WITH
            and operators[-1:] == [WITH]
        ):
            raise ValueError("WITH joins one licence and one exception.")
        if token == "(":
            operators.append(token)
        elif expects_operand:
            output.append(token)
        else:
            while (
                operators
                and operators[-1] != "("
                and _PRECEDENCE[operators[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
            elif operators:
                operators.pop()
            else:
                raise ValueError("A parenthesis is closed that was not opened.")
        expects_operand = token == "(" or token in _PRECEDENCE
        previous = token
    if expects_operand or "(" in operators:
        raise ValueError("The expression is not complete.")
    return output + operators[::-1]


def licenses_in(postfix: list[str]) -> list[str]:
    """Return the licence identifiers in an expression, excluding exceptions."""
    return [
        token
        for token, next_token in zip(postfix, [*postfix[1:], None])
        if token not in _PRECEDENCE and next_token != WITH
    ]


def evaluate(postfix: list[str], scorer: Callable[[str, str | None], float]) -> float:
    """Score an expression using ``scorer(licence, exception)``. OR takes the maximum score and AND the minimum."""
    stack = []

    def to_score(operand: str | float) -> float:
        return scorer(operand, None) if isinstance(operand, str) else operand

    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        stack.append(
            scorer(left, right)
            if token == WITH
            else (max if token == OR else min)(to_score(left), to_score(right))
        )
    return to_score(stack.pop())
