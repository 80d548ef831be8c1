"""Job registry for the command line and schedulers."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_MODULES = (
    "plans.insurance.lapse",
    "plans.insurance.propensity",
    "plans.insurance.agents",
    "plans.insurance.lifetime_value",
    "plans.insurance.engagement",
    "plans.insurance.cross_selling",
    "plans.insurance.segmentation",
    "plans.reviews.feed",
    "plans.reviews.sentiment",
    "plans.reviews.learning",
    "plans.messages.spam",
    "plans.markets.prices",
    "plans.markets.forecasts",
    "plans.payments.fraud",
    "plans.payments.forest_limits",
    "plans.payments.resampling",
    "plans.payments.features",
    "plans.vehicles.cleaning",
    "plans.vehicles.pricing",
    "plans.vehicles.body_types",
    "plans.vehicles.lookalikes",
    "plans.vehicles.saloons",
    "plans.vehicles.families",
    "plans.retail.coupons",
    "plans.quality.profiles",
    "plans.exchange.transfers",
    "streaming.jobs",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions that each job module exports in ``__all__``, keyed by name."""
    modules = [importlib.import_module(f"riskloom.{name}") for name in JOB_MODULES]
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


def get_job_summary(job: Callable) -> str:
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())
