"""Quality gate and promotion decisions on registry rows built here."""
import datetime as dt

from flowsentry.operators import registry as R
from flowsentry.plans import registry as plans

SCHEMA = ("model_version string, family string, trained_at timestamp, alias string, accuracy double, "
          "f1_macro double, f1_weighted double, precision_macro double, recall_macro double, params string")
T0 = dt.datetime(2026, 1, 1)


def _reg(spark, rows):
    return spark.createDataFrame([(v, "random_forest", T0, a, acc, 0.8, 0.9, 0.8, 0.8, "{}") for v, a, acc in rows],
                                 SCHEMA)


def test_gate_edges(spark):
    reg = _reg(spark, [("p", "production", 0.995), ("eq", None, 0.995), ("low", None, 0.99),
                       ("none", None, None), ("c", "challenger", 0.999)])
    got = {r["model_version"]: r for r in R.quality_gate(reg).collect()}
    assert got["eq"]["passed"] and got["c"]["passed"]
    assert not got["low"]["passed"]
    assert got["none"]["candidate_accuracy"] == 0.0 and not got["none"]["passed"]
    nochamp = _reg(spark, [("a", None, 0.999)])
    assert not R.quality_gate(nochamp).first()["passed"]


def test_promotion_floor_and_gate(spark):
    at_floor = R.promotion_decision(_reg(spark, [("p", "production", 0.99), ("c", "challenger", 0.995)])).first()
    assert at_floor["promote"] and at_floor["reason"] == "promoted" and at_floor["model_version"] == "c"
    below = R.promotion_decision(_reg(spark, [("p", "production", 0.99), ("c", "challenger", 0.9949)])).first()
    assert below["reason"] == "below_floor"
    gated = R.promotion_decision(_reg(spark, [("p", "production", 0.999), ("c", "challenger", 0.997)])).first()
    assert gated["reason"] == "gate_failed" and not gated["promote"]
    none = R.promotion_decision(_reg(spark, [("p", "production", 0.999)])).first()
    assert none["reason"] == "no_candidate" and none["model_version"] is None


def test_apply_decision_moves_alias_only_when_promoted(spark):
    reg = _reg(spark, [("p", "production", 0.99), ("c", "challenger", 0.997)])
    after = {r["model_version"]: r["alias"] for r in R.apply_decision(reg, R.promotion_decision(reg)).collect()}
    assert after == {"p": None, "c": "production"}
    reg2 = _reg(spark, [("p", "production", 0.999), ("c", "challenger", 0.997)])
    kept = {r["model_version"]: r["alias"] for r in R.apply_decision(reg2, R.promotion_decision(reg2)).collect()}
    assert kept == {"p": "production", "c": "challenger"}


def test_next_decision_sees_the_moved_alias(spark, tmp_path):
    _reg(spark, [("p", "production", 0.99), ("c", "challenger", 0.997)]).write.parquet(str(tmp_path / "tables/model_registry.parquet"))
    run = [plans.promotion_decision(spark, str(tmp_path / "tables"), str(tmp_path / "registry")).first() for _ in range(2)]
    assert [(r["reason"], r["champion_version"]) for r in run] == [("promoted", "p"), ("no_candidate", "c")]
