import math

from fermata.plans.context import raw_readings
from fermata.plans.models import VERSIONED_PREDICTIONS
from fermata.plans.promotion import promote_soft_sensor, training_window
from fermata.plans.scoring import choose_model, models_table
from fermata.sources.tables import read_version, shared_scratch, version_numbers


def test_the_better_model_on_later_batches_is_put_into_use(spark, data_dir):
    raw, models = raw_readings(spark, data_dir), models_table(spark, data_dir)
    registered = {r.model_id: r for r in models.collect()}
    root = shared_scratch(spark, "promotion")
    unused = promote_soft_sensor(spark, raw, models.where("not is_active"), root)
    new = choose_model(unused.registry)
    assert unused.promoted and list(unused.later_rmse) == [new["model_id"]]
    scored = read_version(spark, f"{root}/t_raman_prediction", VERSIONED_PREDICTIONS)
    assert {r.model_id for r in scored.select("model_id").distinct().collect()} == {new["model_id"]}
    later = scored.where(f"batch_number > {training_window(raw)}").collect()
    errors = [r.predicted_penicillin_concentration - r.penicillin_concentration_g_l for r in later]
    rmse = math.sqrt(sum(e * e for e in errors) / len(errors))
    assert math.isclose(rmse, unused.later_rmse[new["model_id"]], rel_tol=1e-9)

    # The same training again gives an equal model, which doesn't replace the one in use.
    again = promote_soft_sensor(spark, raw, unused.registry, root)
    assert not again.promoted and choose_model(again.registry)["model_id"] == new["model_id"]
    assert version_numbers(spark, f"{root}/t_raman_prediction") == [1]
    added = again.registry.where(f"model_id > {new['model_id']}").first()
    assert (added.model_id, added.version, added.is_active) == (new["model_id"] + 1, new["version"] + 1, False)
    kept = {r.model_id: r for r in again.registry.collect() if r.model_id in registered and r.model_id < new["model_id"]}
    assert all(row == registered[i] for i, row in kept.items())
