"""Limiting distribution of a small Markov chain by GTH state elimination (Grassmann, Taksar and Heyman, 1985)."""

import numpy as np


def limiting_distribution(transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each state's limiting probability and its closed class representative (-1 if transient or unreachable).

    The diagonal of ``transitions`` holds the initial distribution, since self-transition probabilities are implied.
    Eliminating a state redirects its incoming transitions to its successors. One state per closed class remains and
    holds the class's total probability mass, which back-substitution then distributes over the eliminated states.
    """
    probabilities = transitions.diagonal().copy()
    rates = transitions - np.diag(probabilities)
    eliminated = []
    for state in range(len(rates)):
        sources = np.flatnonzero(rates[:, state])
        targets = np.flatnonzero(rates[state])
        if len(targets):
            incoming = rates[sources, state]
            outgoing = rates[state, targets]
            exit_probabilities = outgoing / outgoing.sum()
            rates[np.ix_(sources, targets)] += np.outer(incoming, exit_probabilities)
            probabilities[targets] += probabilities[state] * exit_probabilities
            rates[sources, sources] = rates[sources, state] = rates[state] = (
                probabilities[state]
            ) = 0
            eliminated.append((state, sources, incoming, outgoing.sum()))

    classes = np.where(probabilities > 0, np.arange(len(probabilities)), -1)
    class_mass = probabilities.copy()
    for state, sources, incoming, outgoing in reversed(eliminated):
        classes[state] = class_id = classes[sources].max(initial=-1)
        if class_id >= 0:
            inflow = probabilities[sources] @ incoming / class_mass[class_id]
            probabilities[classes == class_id] *= outgoing / (outgoing + inflow)
            probabilities[state] = class_mass[class_id] * inflow / (outgoing + inflow)
    return probabilities, classes
