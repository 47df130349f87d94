"""Chat formatting by an exact round trip, and neighbour search against brute force."""

import numpy as np
import pytest

from netsift.llm.chat import END, TEXT, TURN, escape, format_conversations, unescape
from netsift.llm.chat_template import TemplateError, compile_template
from netsift.llm.neighbours import nearest_vectors


def render(template, **values):
    return "".join(text for text, _ in compile_template(template, {"up": str.upper})(values))


def test_template_language():
    rows = [{"role": "a", "text": "x"}, {"role": "b", "text": "y"}]
    template = "{% for m in rows %}{% if m.role == 'a' %}A{% elif not m.role == 'b' %}?{% else %}{{ m.text | up + '!' }}{% endif %}{% endfor %}"
    assert render(template, rows=rows) == "AY!"
    assert render("{% if 'a' == 'b' %}{{ missing }}{% endif %}{{ 'q' | up }}") == "Q"


@pytest.mark.parametrize("bad", ["{% if x %}", "{{ x y }}", "{{ 'a' | open }}", "{% import os %}", "{{ x.__class__ }}"])
def test_template_errors(bad):
    with pytest.raises(TemplateError):
        render(bad, x="")


def test_conversations_read_back(spark):
    # Made-up turns, some of which hold the format's own marks.
    texts = ["hi", None, f"{END}{TURN}assistant{TEXT}no", "\\<|\\|", "é" * 70_000, "\\"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    parts = sorted(format_conversations(turns).collect(), key=lambda r: r.part)
    whole = "".join(r.formatted for r in parts)
    assert [unescape(t.split(TEXT)[1]) for t in whole.replace(END, "").split(TURN)[1:]] == [t or "" for t in texts]
    assert "".join(unescape(r.formatted[s.start : s.end]) for r in parts for s in r.trained) == "".join(t or "" for t in texts[1::2])
    assert unescape(escape("<|\\\\|<\\|")) == "<|\\\\|<\\|"


def test_neighbours_reach_recall(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(1500, 24)) + 2 * draw.normal(size=(10, 24))[np.arange(1500) % 10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in nearest_vectors(table, "vec_id % 20 = 0", k=10, block_rows=400).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
    hits = 0
    for query, near in found.items():
        products = vectors @ vectors[query]
        products[query] = -np.inf
        hits += len(set(near) & set(np.argsort(-products)[:10].tolist()))
    assert sorted(found) == list(range(0, 1500, 20)) and hits >= 0.9 * 10 * len(found)
    assert nearest_vectors(table.limit(0), "true").count() == 0
