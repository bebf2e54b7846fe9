"""Sliding-window forecasting samples, each with a lookback window of inputs and a later target."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame

from gridtally.functions.expressions import (
    all_not_null,
    inline_rows,
    literal,
    aliased_exprs,
)
from gridtally.functions.statistics import min_max_scale
from gridtally.sources.scratch import materialize


@dataclass(frozen=True)
class LookbackConfig:
    """Windowing and split settings for a series. Each row is one time step; gaps aren't filled.

    Attributes:
        length: Number of input steps.
        horizon: Number of steps from the last input to the target.
        held_back: Number of trailing steps that are never used as a target.
        train_share: Fraction of samples (earliest first, rounded down) not assigned to ``test``.
        fit_share: Fraction of those (earliest first) used for ``train`` rather than ``validation``.
    """

    length: int
    horizon: int = 1
    held_back: int = 0
    train_share: float = 0.8
    fit_share: float = 1.0

    def __post_init__(self) -> None:
        if min(self.length, self.horizon) < 1 or not 0 < self.train_share <= 1:
            raise ValueError(
                f"{self} needs a step of input, a step ahead and a share up to 1"
            )

    @property
    def reach(self) -> int:
        """The number of steps from a sample's first input to its target."""
        return self.length + self.horizon - 1

    def with_validation(self, fit_share: float = 0.9) -> LookbackConfig:
        return replace(self, fit_share=fit_share)


NEXT_DAY = LookbackConfig(length=24)
THREE_DAYS_AHEAD = LookbackConfig(length=48, horizon=3, held_back=1, train_share=0.7)


@dataclass(frozen=True)
class PackedSeries:
    """Daily time series, packed one per row so that samples are array slices.

    Row size is bounded because a series has about one step per calendar day. Only these compact
    rows are shuffled or stored. Samples are larger by a factor of the lookback length, so they are
    generated where they are used.

    Attributes:
        packed: The ``by`` columns, the sorted ``days``, their ``values`` (all channels, flattened
            in time-major order) and each channel's minimum and maximum in ``lows`` and ``highs``.
        channels: The numeric columns in each time step. The last one is the target.
    """

    packed: DataFrame
    channels: tuple[str, ...]
    by: tuple[str, ...] = ()

    @classmethod
    def pack(
        cls, df: DataFrame, channels: Sequence[str], by: Sequence[str] = ()
    ) -> PackedSeries:
        """Pack daily rows sorted by day, then by value, skipping any with a null day or channel."""

        def build_channel_array(template: str) -> str:
            return (
                f"array({', '.join(template.format(channel) for channel in channels)})"
            )

        channel_fields = ", ".join(
            f"double({channel}) AS {channel}" for channel in channels
        )
        steps = f"sort_array(collect_list(struct(day, {channel_fields})))"
        if len(channels) == 1:
            values = f"steps.{channels[0]}"
        else:
            values = (
                f"flatten(transform(steps, step -> {build_channel_array('step.{}')}))"
            )
        lows = build_channel_array("double(min({}))")
        highs = build_channel_array("double(max({}))")
        packed_df = (
            df.filter(all_not_null(["day", *channels]))
            .groupBy(*by)
            .agg(*aliased_exprs(steps=steps, lows=lows, highs=highs))
            .selectExpr(
                *by, "steps.day AS days", f"{values} AS values", "lows", "highs"
            )
        )
        return cls(packed_df, tuple(channels), tuple(by))

    def materialized(self) -> PackedSeries:
        """Return a copy backed by a scratch table, for jobs that make multiple passes."""
        return replace(self, packed=materialize(self.packed))

    def scaled(self) -> PackedSeries:
        """Return a copy with each channel of each series independently min-max scaled to [0, 1]."""
        channel_index = f"i % {len(self.channels)}"
        scaled_expr = min_max_scale(
            "x", f"lows[{channel_index}]", f"highs[{channel_index}]"
        )
        array_exprs = (
            f"transform({name}, (x, i) -> {scaled_expr}) AS {name}"
            for name in ("values", "lows", "highs")
        )
        return replace(
            self, packed=self.packed.selectExpr(*self.by, "days", *array_exprs)
        )

    def ranges(self) -> list[tuple[float, float]]:
        """Return each channel's minimum and maximum across all series."""
        aggs = (
            f"array(min(lows[{i}]), max(highs[{i}]))" for i in range(len(self.channels))
        )
        return [tuple(pair) for pair in self.packed.selectExpr(*aggs).first()]

    def samples(self, lookback: LookbackConfig, with_origin: bool = False) -> DataFrame:
        """Return a row per sample: ``sample_no``, ``target_day``, ``inputs``, ``target``, ``split``.

        ``inputs`` is flattened oldest first, so it ends with the target channel's latest value.
        ``with_origin`` adds the day of the last input step as ``origin_day``.
        """
        num_channels = len(self.channels)
        target_offset = lookback.reach
        origin_exprs = (
            [f"days[start + {lookback.length - 1}] AS origin_day"]
            if with_origin
            else []
        )
        return (
            self._splits(lookback)
            .selectExpr("*", "explode(sequence(first_sample, end_sample - 1)) AS start")
            .selectExpr(
                *self.by,
                "bigint(start) AS sample_no",
                f"days[start + {target_offset}] AS target_day",
                f"slice(values, start * {num_channels} + 1, {lookback.length * num_channels}) AS inputs",
                f"values[(start + {target_offset + 1}) * {num_channels} - 1] AS target",
                "split",
                *origin_exprs,
            )
        )

    def open_samples(self, lookback: LookbackConfig) -> DataFrame:
        """Return ``origin_day``, ``target_day`` and ``inputs`` for targets past a series' end.

        Beyond the end of the series, each step is one calendar day.
        """
        num_channels = len(self.channels)
        future_df = self.packed.selectExpr(
            "*", f"explode(sequence(1, {lookback.horizon})) AS ahead"
        )
        starts_df = future_df.selectExpr(
            "*", f"size(days) - 1 + ahead - {lookback.reach} AS start"
        )
        return starts_df.filter("start >= 0").selectExpr(
            *self.by,
            f"days[start + {lookback.length - 1}] AS origin_day",
            "element_at(days, -1) + ahead AS target_day",
            f"slice(values, start * {num_channels} + 1, {lookback.length * num_channels}) AS inputs",
        )

    def stretches(self, lookback: LookbackConfig) -> DataFrame:
        """Return the unwindowed ``values`` spanned by the samples of each series and ``split``."""
        num_channels = len(self.channels)
        size = f"(end_sample - first_sample + {lookback.reach}) * {num_channels}"
        segment_expr = (
            f"slice(values, first_sample * {num_channels} + 1, {size}) AS values"
        )
        return self._splits(lookback).selectExpr("split", segment_expr)

    def latest(self, length: int) -> DataFrame:
        """Return ``last_day`` and the last ``length`` steps as ``inputs``; skip shorter series."""
        size = length * len(self.channels)
        return self.packed.filter(f"size(days) >= {length}").selectExpr(
            *self.by,
            "element_at(days, -1) AS last_day",
            f"slice(values, {-size}, {size}) AS inputs",
        )

    def _splits(self, lookback: LookbackConfig) -> DataFrame:
        """Return one row per series and non-empty ``split``, with its range of sample numbers."""
        count = f"greatest(size(days) - {lookback.reach + lookback.held_back}, 0)"
        val_end = f"int(floor({count} * {literal(lookback.train_share)}))"
        train_end = f"int(floor({val_end} * {literal(lookback.fit_share)}))"
        bounds = zip(
            ("train", "validation", "test"), pairwise(["0", train_end, val_end, count])
        )
        splits = inline_rows(
            {"split": literal(split), "first_sample": start, "end_sample": end}
            for split, (start, end) in bounds
        )
        return self.packed.select("*", splits).filter("first_sample < end_sample")
