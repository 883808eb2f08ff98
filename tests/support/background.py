"""Run slow parametrized checks concurrently, since a single check leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor


def start_background_checks(request, check):
    """Submit ``check(**params)`` for each selected test that uses the calling fixture.

    Yields a function that takes a test's parameters and waits for the result of its check.
    """
    test_params = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {
        frozenset(params.items()): pool.submit(check, **params)
        for params in test_params
    }
    yield lambda **params: futures[frozenset(params.items())].result()
    pool.shutdown(cancel_futures=True)
