"""Binning, ordinal encoding and validation for ordered categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    isnan,
    lit,
    nullifzero,
    raise_error,
    when,
)


@dataclass(frozen=True)
class Bands:
    """Labelled numeric bins. ``above`` maps each label to its exclusive lower bound."""

    above: Mapping[str, float]
    otherwise: str

    @property
    def labels(self) -> tuple[str, ...]:
        """All labels in descending threshold order, with the default label last."""
        return (*sorted(self.above, key=self.above.get, reverse=True), self.otherwise)

    def classify(self, value: Column) -> Column:
        """Return the label of the highest threshold exceeded. Null and NaN get ``otherwise``."""
        label = when(isnan(value), self.otherwise)
        for name in self.labels[:-1]:
            label = label.when(value > self.above[name], name)
        return label.otherwise(self.otherwise)


def label_ordinal(label: Column, labels: Sequence[str]) -> Column:
    """Return a label's 1-based position for sorting in declared order; null if it is unknown."""
    return nullifzero(array_position(lit(list(labels)), label)).cast("int")


def ordinal_label(ordinal: Column, labels: Sequence[str]) -> Column:
    """Return the label at a 1-based position, or null if it is out of range."""
    return get(lit(list(labels)), ordinal - 1)


def require_label(label: Column, labels: Sequence[str]) -> Column:
    """Return the value unchanged if it is null or in ``labels``; otherwise fail the job."""
    error_message = concat(
        lit(f"Expected one of {', '.join(labels)} but found: "), label
    )
    return when(~label.isin(*labels), raise_error(error_message)).otherwise(label)
