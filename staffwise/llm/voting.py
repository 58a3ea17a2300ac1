"""Weak supervision: what labelers that vote or abstain say together, without any true labels."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def posterior(
    patterns: np.ndarray,
    counts: np.ndarray,
    belief: Sequence[Sequence[float]],
    share: float,
    abstaining_tells: bool = True,
    firmness: float = 0.02,
    rounds: int = 200,
) -> np.ndarray:
    """Chance that the answer is yes, for each pattern of votes, by expectation-maximisation.

    `patterns` holds the votes no, abstain and yes (-1, 0, 1) of every labeler, `counts` how often each
    pattern occurs. Every labeler has its own chance of each vote where the answer is no and where it is
    yes. `belief` gives these chances as expected beforehand and `share` that of yes answers; both count
    like `firmness` times as many patterns as were seen, which keeps the answers from trading places.

    Without `abstaining_tells`, only given votes count. This suits labelers that each know one kind
    of thing and are silent on all others.
    """
    votes = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    if not abstaining_tells:
        votes[:, :, 1] = 0
    weight = counts / counts.sum()
    expected = np.asarray(belief)[:, None, :]
    chance = np.repeat(expected, patterns.shape[1], axis=1)
    prior = np.array([1 - share, share])
    answer, yes = prior, np.zeros(len(counts))
    for _ in range(rounds):
        log = np.log(answer) + np.einsum("prv,crv->pc", votes, np.log(chance))
        new = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))
        if np.abs(new - yes).max() < 1e-9:
            break
        yes = new
        of = np.stack([1 - yes, yes]) * weight
        chance = np.einsum("cp,prv->crv", of, votes) + firmness * expected
        chance /= chance.sum(axis=2, keepdims=True)
        answer = (of.sum(axis=1) + firmness * prior) / (1 + firmness)
    return yes
