"""Brute-force reference implementations for checking the operators."""

import unicodedata


def fold(name):
    decomposed = unicodedata.normalize("NFD", name.lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def levenshtein_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[j] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


def is_within_one_typo(left, right):
    def get_deletion_variants(word):
        return {word[:i] + word[i + 1 :] for i in range(len(word) + 1)}

    return bool(get_deletion_variants(left) & get_deletion_variants(right))


def find_connected_components(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
