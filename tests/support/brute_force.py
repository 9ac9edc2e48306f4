"""Brute-force reference implementations shared across tests."""

from fractions import Fraction


def reference_sigma_clip(
    values: list[int], sigmas: int, max_passes: int
) -> tuple[list[int], int]:
    """Return the inliers after sigma clipping and the number of passes that removed outliers."""
    for passes in range(max_passes):
        mean = Fraction(sum(values), len(values))
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        inliers = [
            value for value in values if (value - mean) ** 2 <= sigmas**2 * variance
        ]
        if inliers == values:
            return values, passes
        values = inliers
    return values, max_passes
