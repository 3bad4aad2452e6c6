"""Run independent checks concurrently.

On tiny tables, single-threaded query planning dominates run time, so several jobs can run at once.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

_THREADS = 4


@contextmanager
def side_by_side(request, spark, check, settings=None):
    """Submit ``check(session, job)`` for the ``job`` of every selected test that uses the fixture.

    Each check runs in its own Spark session. Yields a dict of futures keyed by job.
    """

    def run_check(job):
        session = spark.newSession()
        for key, value in (settings or {}).items():
            session.conf.set(key, value)
        check(session, job)

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    jobs = [item.callspec.params["job"] for item in tests]
    pool = ThreadPoolExecutor(_THREADS)
    try:
        yield {job: pool.submit(run_check, job) for job in jobs}
    finally:
        pool.shutdown(cancel_futures=True)
