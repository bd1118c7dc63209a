"""Physical plans: pre-aggregated dedup, one shuffle of bars, no Python in indicators, risk or pricing."""

from candela.operators import options
from candela.operators.indicators import add_all_indicators
from candela.operators.risk import risk_summary
from candela.sources.bars import read_clean_bars
from candela.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_shuffle_once_and_stay_in_the_jvm(spark, data_root):
    p = plan(add_all_indicators(read_clean_bars(spark, f"{data_root}/sf0.01")))
    # copies collapse map-side before the first shuffle; the second carries one row per bar
    assert "partial_max_by" in p
    assert p.count("Exchange hashpartitioning") == 2
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "SinglePartition" not in p


def test_risk_summary_broadcasts_the_benchmark_and_runs_no_python(spark, data_root):
    p = plan(risk_summary(read_clean_bars(spark, f"{data_root}/sf0.01")))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "EvalPython" not in p
    assert "SinglePartition" not in p


def test_option_valuation_is_one_projection(spark, data_root):
    p = plan(options.with_valuation(read_table(spark, f"{data_root}/sf0.01", "option_book")))
    assert "Exchange" not in p and "EvalPython" not in p
    assert "WholeStageCodegen" in p or "*(" in p
