"""Normalisation of provider column headers to bronze column names."""

from __future__ import annotations


def normalize_name(name: str) -> str:
    """Strip surrounding blanks, lower-case (Unicode rules), spaces to ``_``.

    ``" Adj Close "`` becomes ``adj_close``. Idempotent.
    """
    return name.strip().lower().replace(" ", "_")


def normalize_names(names: list[str]) -> list[str]:
    return [normalize_name(n) for n in names]
