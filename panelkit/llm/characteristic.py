"""Eigenvalues and eigenvectors of exact integer covariance matrices, through the characteristic polynomial."""

from __future__ import annotations

from fractions import Fraction
from math import prod

import numpy as np

#: Digits after the binary point of the isolated roots, and the share of a root that its interval may span.
FRACTION_BITS, ROOT_BITS = 64, 60
#: Inverse iteration starts this share of the gap to the next root away from its own root.
OFFSET = 1e-3


def is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every n below 3 billion."""
    if n % 2 == 0:
        return n == 2
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (0, 1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return n > 1


def primes_beyond(bound: int) -> list[int]:
    """The largest primes below 2**31 whose product is over ``bound``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo a prime, the constant first.

    Elimination by similar row and column steps gives Hessenberg form, whose leading minors
    follow from each other.
    """
    h = (matrix % p).astype(np.int64)
    n = len(h)
    for k in range(1, n - 1):
        filled = np.flatnonzero(h[k:, k - 1])
        if not len(filled):
            continue
        swap = k + filled[0]
        h[[k, swap]] = h[[swap, k]]
        h[:, [k, swap]] = h[:, [swap, k]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % p).sum(axis=1)) % p
    minors = np.zeros((n + 1, n + 1), np.int64)
    minors[0, 0] = 1
    for k in range(n):
        weights, below = np.empty(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * below % p
            below = below * int(h[i, i - 1]) % p
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1] = (minors[k + 1] - (weights[:, None] * minors[: k + 1] % p).sum(axis=0)) % p
    return minors[n].tolist()


def lifted(residues: dict[int, list[int]]) -> list[int]:
    """Signed integers from their residues by prime (Chinese remainders)."""
    whole = prod(residues)
    parts = {p: whole // p * pow(whole // p, -1, p) for p in residues}
    values = [sum(r[i] * parts[p] for p, r in residues.items()) % whole for i in range(len(next(iter(residues.values()))))]
    return [v - whole if 2 * v > whole else v for v in values]


def _roots_above(polynomial: list[int], a: int) -> int:
    """Roots above ``a``, repeated ones counted each time: sign changes after moving ``a`` to 0, as all roots are real."""
    c = polynomial[:]
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += a * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def _positive_at(polynomial: list[int], x: int) -> bool:
    value = 0
    for c in reversed(polynomial):
        value = value * x + c
    return value > 0


def positive_roots(polynomial: list[int]) -> list[tuple[Fraction, int]]:
    """Distinct positive roots, largest first, and how often each occurs; all roots must be real and none negative.

    Intervals are halved until each holds one root or is too narrow for doubles to tell its roots apart.
    """
    while polynomial and polynomial[0] == 0:
        polynomial = polynomial[1:]
    degree = len(polynomial) - 1
    if degree < 1:
        return []
    fine = [c << FRACTION_BITS * (degree - i) for i, c in enumerate(polynomial)]
    top = (-polynomial[-2] + 1) << FRACTION_BITS  # the sum of all roots
    open_, found = [(0, top, degree, 0)], []
    while open_:
        low, high, over_low, over_high = open_.pop()
        n = over_low - over_high
        if n == 0:
            continue
        narrow = high - low <= max(1, high >> ROOT_BITS)
        if n == 1 and not narrow:
            sign = over_high % 2 == 0  # of the polynomial between this root and the next one above
            while high - low > max(1, high >> ROOT_BITS):
                middle = (low + high) // 2
                low, high = (low, middle) if _positive_at(fine, middle) == sign else (middle, high)
            narrow = True
        if narrow:
            found.append((Fraction(low + high, 2 << FRACTION_BITS), n))
            continue
        middle = (low + high) // 2
        over = _roots_above(fine, middle)
        open_ += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return sorted(found, reverse=True)


def _wide(matrix: np.ndarray) -> np.ndarray:
    """Integers as extended doubles, rounded once."""
    high = matrix.astype(np.float64)
    low = (matrix - np.vectorize(int, otypes=[object])(high)).astype(np.float64)
    return high.astype(np.longdouble) + low


def eigenvectors(matrix: np.ndarray, roots: list[tuple[Fraction, int]], count: int) -> np.ndarray:
    """Unit eigenvectors as columns for the ``count`` largest roots of a symmetric integer matrix.

    Inverse iteration near each root; every solution is corrected by its residual in extended
    precision. A repeated root gets an orthonormal basis of its null space.
    """
    size, top = len(matrix), float(roots[0][0])
    scaled = _wide(matrix) / np.longdouble(top)
    values = [float(r / roots[0][0]) for r, _ in roots]
    zero = [0.0] * (sum(n for _, n in roots) < size)
    columns: list[np.ndarray] = []
    for i, (value, (_, times)) in enumerate(zip(values, roots)):
        if len(columns) >= count:
            break
        gap = min((abs(value - v) for v in values[:i] + values[i + 1 :] + zero), default=value)
        shifted = scaled - np.eye(size) * np.longdouble(value + OFFSET * gap)
        inverse = np.linalg.inv(shifted.astype(np.float64))
        basis = np.random.RandomState(i).standard_normal((size, times)).astype(np.longdouble)
        for _ in range(10):
            solved = inverse @ basis
            for _ in range(3):
                solved = solved + inverse @ (basis - shifted @ solved)
            basis = _orthonormal(solved)
        columns += list(basis.T)
    return np.array(columns[:count]).T


def _orthonormal(columns: np.ndarray) -> np.ndarray:
    out: list[np.ndarray] = []
    for column in columns.T:
        for _ in range(2):
            column = column / np.sqrt((column * column).sum())
            for other in out:
                column = column - other * (other * column).sum()
        out.append(column / np.sqrt((column * column).sum()))
    return np.array(out).T
