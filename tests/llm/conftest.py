from tests.plans.conftest import ran, running_jobs

__all__ = ["ran", "running_jobs"]
