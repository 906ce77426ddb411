"""Conversations rendered by compiled templates, with marks for what a model learns to say.

A template is parsed into a tree, constant parts are folded together, and the
rest becomes Python closures. Expressions may only read the variables given,
compare, join and choose; there are no calls, so a template cannot reach
anything else. Strings that the template itself writes as control marks are
escaped inside texts, and reading a formatted conversation undoes that.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
CONST, SHOW, IF, FOR, GENERATION = "const", "show", "if", "for", "generation"

INSTRUCTION_TEMPLATE = (
    "{% for turn in turns %}[INST]{{ turn.role }}[/INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% endgeneration %}"
    "{% else %}{{ turn.text }}{% endif %}</s>{% endfor %}"
)
CONTROLS = ("[INST]", "[/INST]", "</s>")

Expression = Callable[[dict], Any]


def expression(source: str) -> tuple[Expression, bool]:
    """A closure for an expression, and whether it is constant."""

    def build(node: ast.AST) -> tuple[Expression, bool]:
        match node:
            case ast.Constant(value=str() | int() | bool() | None as value):
                return (lambda names: value), True
            case ast.Name(id=name):
                return (lambda names: names[name]), False
            case ast.Attribute(value=inner, attr=key):
                of, _ = build(inner)
                return (lambda names: of(names)[key]), False
            case ast.UnaryOp(op=ast.Not(), operand=inner):
                of, fixed = build(inner)
                return fold(lambda names: not of(names), fixed)
            case ast.BoolOp(op=op, values=values):
                parts = [build(v) for v in values]
                pick = all if isinstance(op, ast.And) else any
                return fold(lambda names: pick(f(names) for f, _ in parts), all(c for _, c in parts))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                (a, fixed_a), (b, fixed_b) = build(left), build(right)
                return fold(lambda names: a(names) + b(names), fixed_a and fixed_b)
            case ast.Compare(left=left, ops=[ast.Eq() | ast.NotEq() as op], comparators=[right]):
                (a, fixed_a), (b, fixed_b) = build(left), build(right)
                same = isinstance(op, ast.Eq)
                return fold(lambda names: (a(names) == b(names)) is same, fixed_a and fixed_b)
        raise ValueError(f"not allowed in a template: {ast.unparse(node)}")

    def fold(f: Expression, fixed: bool) -> tuple[Expression, bool]:
        if not fixed:
            return f, False
        value = f({})
        return (lambda names: value), True

    return build(ast.parse(source.strip(), mode="eval").body)


def parse(template: str) -> list[tuple]:
    """The tree of a template: nodes (kind, ...) with their bodies as lists."""
    parts, at = [], 0
    for tag in TAG.finditer(template):
        parts += [(CONST, template[at : tag.start()]), (SHOW, tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    parts.append((CONST, template[at:]))
    position = 0

    def body(*ends: str) -> tuple[list[tuple], str]:
        nonlocal position
        nodes: list[tuple] = []
        while position < len(parts):
            kind, text = parts[position]
            position += 1
            if kind != "tag":
                nodes.append((kind, text))
                continue
            word, _, rest = text.partition(" ")
            if word in ends:
                return nodes, text
            if word == "for":
                name, _, over = rest.partition(" in ")
                nodes.append((FOR, name.strip(), over, body("endfor")[0]))
            elif word == "generation":
                nodes.append((GENERATION, body("endgeneration")[0]))
            elif word == "if":
                then, end = body("else", "endif")
                nodes.append((IF, rest, then, body("endif")[0] if end == "else" else []))
            else:
                raise ValueError(f"unexpected tag: {text}")
        if ends:
            raise ValueError(f"missing {ends[-1]}")
        return nodes, ""

    return body()[0]


def fold_constants(nodes: Iterable[tuple]) -> list[tuple]:
    """Constant expressions become text, decided branches their body, neighbouring texts one."""
    folded: list[tuple] = []
    for kind, *rest in nodes:
        if kind == SHOW:
            value, fixed = expression(rest[0])
            new = [(CONST, str(value({})))] if fixed else [(kind, *rest)]
        elif kind == IF:
            test, fixed = expression(rest[0])
            then, other = fold_constants(rest[1]), fold_constants(rest[2])
            new = (then if test({}) else other) if fixed else [(kind, rest[0], then, other)]
        elif kind in (FOR, GENERATION):
            new = [(kind, *rest[:-1], fold_constants(rest[-1]))]
        else:
            new = [(kind, *rest)]
        for node in new:
            if node[0] == CONST and folded and folded[-1][0] == CONST:
                node = (CONST, folded.pop()[1] + node[1])
            if node != (CONST, ""):
                folded.append(node)
    return folded


class ChatTemplate:
    """A compiled template. ``render`` gives the text and the spans a model learns to write."""

    def __init__(self, source: str = INSTRUCTION_TEMPLATE, controls: Iterable[str] = CONTROLS):
        self.controls = tuple(controls)
        if any("\\" in c or len(c) < 2 for c in self.controls):
            raise ValueError("control strings need two characters or more and no backslash")
        self._starts = re.compile("(?=" + "|".join(map(re.escape, self.controls)) + ").", re.S) if self.controls else None
        self._write = self._compile(fold_constants(parse(source)))

    def escape(self, text: str) -> str:
        """Backslashes are doubled, and a single one breaks up each control string."""
        text = text.replace("\\", "\\\\")
        return self._starts.sub(lambda m: m[0] + "\\", text) if self._starts else text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def _compile(self, nodes: list[tuple]) -> Callable[[dict, list[str], list[tuple[int, int]]], None]:
        steps = [self._step(node) for node in nodes]

        def run(names: dict, out: list[str], spans: list) -> None:
            for step in steps:
                step(names, out, spans)

        return run

    def _step(self, node: tuple) -> Callable[[dict, list[str], list], None]:
        kind, *rest = node
        if kind == CONST:
            return lambda names, out, spans: out.append(rest[0])
        if kind == SHOW:
            value, _ = expression(rest[0])
            return lambda names, out, spans: out.append(self.escape(str(value(names))))
        if kind == IF:
            test, _ = expression(rest[0])
            then, other = self._compile(rest[1]), self._compile(rest[2])
            return lambda names, out, spans: (then if test(names) else other)(names, out, spans)
        inner = self._compile(rest[-1])
        if kind == GENERATION:

            def generation(names: dict, out: list[str], spans: list) -> None:
                first = len(out)
                inner(names, out, spans)
                spans.append((first, len(out)))

            return generation
        items, _ = expression(rest[1])

        def loop(names: dict, out: list[str], spans: list) -> None:
            for item in items(names):
                inner(names | {rest[0]: item}, out, spans)

        return loop

    def render(self, turns: list[dict[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """The formatted conversation, and (begin, end) in code points of each generated stretch."""
        out: list[str] = []
        spans: list[tuple[int, int]] = []
        self._write({"turns": turns}, out, spans)
        ends = [0]
        for part in out:
            ends.append(ends[-1] + len(part))
        return "".join(out), [(ends[a], ends[b]) for a, b in spans]


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a conversation that the default template wrote."""
    turns = re.findall(r"\[INST\](.*?)\[/INST\](.*?)</s>", formatted, re.S)
    return [(ChatTemplate.unescape(role), ChatTemplate.unescape(text)) for role, text in turns]


@lru_cache(maxsize=8)
def compiled(source: str, controls: tuple[str, ...]) -> ChatTemplate:
    return ChatTemplate(source, controls)


def format_conversations(rows, source: str = INSTRUCTION_TEMPLATE, controls: tuple[str, ...] = CONTROLS):
    """(conv_id, formatted, generated) for each conversation of (conv_id, turn, role, text) rows.

    Turns follow their number; NULL numbers come first, and equal ones are
    ordered by role and text, so reruns agree. NULL roles and texts are empty.
    Rows without conv_id form one conversation. A conversation is one value,
    so it has to fit into a task. ``generated`` holds the spans a model is
    trained to write, as (begin, end) in code points.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf("formatted string, generated array<struct<begin: int, end: int>>")
    def render(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        template = compiled(source, controls)
        found = [template.render([{"role": r, "text": t} for r, t in zip(*pair)]) for pair in zip(roles, texts)]
        return pd.DataFrame(
            {"formatted": [f for f, _ in found], "generated": [[{"begin": a, "end": b} for a, b in s] for _, s in found]}
        )

    return turns.select("conv_id", render("turns.role", "turns.text").alias("r")).select("conv_id", "r.*")


def read_back(formatted: Column, generated: Column) -> Column:
    """A struct of what a formatted conversation says: its turns and the text under the loss spans."""

    @F.pandas_udf("turns array<struct<role: string, text: string>>, learned string")
    def read(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marked in zip(texts, spans):
            learned = "".join(ChatTemplate.unescape(text[s["begin"] : s["end"]]) for s in marked)
            rows.append(([{"role": r, "text": t} for r, t in read_turns(text)], learned))
        return pd.DataFrame(rows, columns=["turns", "learned"])

    return read(formatted, generated)
