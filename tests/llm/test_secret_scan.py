"""Test the CRF tagger used to detect secrets that the regex rules miss. All credentials are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from gapscout.llm.crf import LinearChainCRF
from tests.llm.support import documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def rule_spans(text):
    spans = [
        (*m.span(), 0)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    spans += [
        (*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    spans += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    spans.sort(key=lambda span: (span[0], span[2]))
    return [
        f"{['assign', 'access', 'hex'][rule_index]}:{start}:{end}"
        for start, end, rule_index in spans
    ]


def path_scores(model, emissions):
    paths = list(itertools.product(range(3), repeat=len(emissions)))
    step_scores = [
        model.transitions[(0, *path[:-1]), path] + emissions[range(len(path)), path]
        for path in paths
    ]
    return np.array(paths), np.sum(step_scores, axis=1)


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 6, 5, 2], [4, 4]])
def test_viterbi_matches_brute_force(lengths):
    rng = np.random.default_rng(sum(lengths))
    for _ in range(10):
        model, sequences = LinearChainCRF(None, rng.normal(size=(3, 3))), [
            rng.normal(size=(n, 3)) for n in lengths
        ]
        best_paths = [
            paths[scores.argmax()]
            for paths, scores in (
                path_scores(model, emissions) for emissions in sequences
            )
        ]
        assert list(
            model.viterbi(np.vstack(sequences), np.cumsum([0, *lengths[:-1]]))
        ) == list(np.concatenate(best_paths))


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(None, rng.normal(size=(3, 3)))
    emissions = rng.normal(size=(5, 3))
    paths, scores = path_scores(model, emissions)
    expected = np.zeros((5, 3, 3))
    for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
        expected[range(5), (0, *path[:-1]), path] += probability
    assert_allclose(model.marginals(emissions[None])[0], expected)
