"""Category suggestion: exact against a brute-force Naive Bayes, and held-out accuracy.

The product names and categories below are made up for the test.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from vendora.operators.suggest import fit, predict, suggest_categories
from vendora.schemas import BRONZE_SCHEMA

TYPES = {
    "Eletrônicos": ["Fone", "Caixa de som", "Monitor", "Teclado", "Roteador", "Câmera"],
    "Eletrodomésticos": ["Cafeteira", "Liquidificador", "Torradeira", "Batedeira", "Aspirador", "Ventilador"],
    "Móveis": ["Cadeira", "Mesa", "Estante", "Poltrona", "Sofá", "Banqueta"],
}
BRANDS = ["Lumo", "Faro", "Zeni", "Aira", "Duna"]


def _catalogue():
    rows = []
    for cat, types in TYPES.items():
        for t in types:
            for i, b in enumerate(BRANDS):
                rows.append((f"{t} {b} {10 + i}", cat))
    return rows


def _words(name):
    return [w for w in re.split(r"[^\w]+|\d+|_", name.lower()) if len(w) > 1]


def _brute_force(train, names):
    docs = Counter(c for _, c in train)
    counts = defaultdict(Counter)
    for n, c in train:
        counts[c].update(_words(n))
    vocab = {w for c in counts for w in counts[c]}
    out = {}
    for name in names:
        ws = _words(name)
        cands = {c for c in counts for w in ws if counts[c][w] > 0}
        if not cands:
            out[name] = None
            continue
        scores = {}
        for c in cands:
            n_c = sum(counts[c].values())
            scores[c] = math.log(docs[c] / len(train)) + sum(
                math.log((counts[c][w] + 1) / (n_c + len(vocab))) for w in ws)
        best = min(scores, key=lambda c: (-scores[c], c))
        out[name] = (best, 1 / sum(math.exp(s - scores[best]) for s in scores.values()))
    return out


def test_matches_brute_force(spark):
    train = _catalogue()[::2]
    names = [n for n, _ in _catalogue()[1::2]] + ["Objeto Desconhecido 1"]
    model = fit(spark.createDataFrame(train, "produto string, categoria string"))
    got = {r.produto: r for r in predict(spark.createDataFrame([(n,) for n in names], "produto string"), model).collect()}
    expected = _brute_force(train, names)
    for n in names:
        if expected[n] is None:
            assert got[n].categoria_sugerida is None
        else:
            assert got[n].categoria_sugerida == expected[n][0]
            assert got[n].confianca == pytest.approx(expected[n][1])


def test_held_out_accuracy(spark):
    catalogue = _catalogue()
    held = [r for i, r in enumerate(catalogue) if i % 5 == 0]
    train = [r for i, r in enumerate(catalogue) if i % 5 != 0]
    model = fit(spark.createDataFrame(train, "produto string, categoria string"))
    names = spark.createDataFrame([(n,) for n, _ in held], "produto string")
    got = {r.produto: r.categoria_sugerida for r in predict(names, model).collect()}
    accuracy = sum(got[n] == c for n, c in held) / len(held)
    assert accuracy >= 0.9


def test_unknown_products_learn_from_labelled_lines(spark):
    products = spark.createDataFrame([("Cafeteira Lumo 10", "Eletrodomésticos", 1), ("Mesa Faro 11", "Móveis", 2),
                                      ("Fone Aira 12", "Eletrônicos", 3)],
                                      "produto string, categoria string, id_produto bigint")
    lines = []
    for name, cat in [("Drone Zeni 3", "Eletrônicos"), ("Drone Zeni 3", "Eletrônicos"), ("Drone Zeni 3", None),
                      ("cafeteira lumo 10", None), ("Cafeteira Lumo 10", None), ("Coisa 9", "Outros")]:
        lines.append((1, 2024, 1, 1, "10:00:00", "Site", "Direto", 1, name, cat, 1.0, 1, "Pix", 1, "A", "F", 30,
                      "C", "Bahia", "Nordeste", 5))
    sales = spark.createDataFrame(lines, BRONZE_SCHEMA)
    got = {r.produto: r for r in suggest_categories(sales, products).collect()}
    assert set(got) == {"Drone Zeni 3", "cafeteira lumo 10", "Coisa 9"}
    assert got["Drone Zeni 3"].categoria_sugerida == "Eletrônicos" and got["Drone Zeni 3"].linhas == 3
    assert got["cafeteira lumo 10"].categoria_sugerida == "Eletrodomésticos"
    assert got["Coisa 9"].categoria_sugerida is None
