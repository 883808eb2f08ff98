"""Failure injection for store commits."""

from contextlib import contextmanager
from itertools import count

import pytest

_injected_failures = {}


@contextmanager
def stopping_at_commit(target, number=1, after_publishing=False):
    """Inject a failure at the nth commit to a store and assert that the block raises it.

    The failure occurs once all files are written: just before the commit becomes visible,
    or just after if ``after_publishing`` is set.
    """
    _injected_failures[f"file:{target}"] = count(1), number, after_publishing
    try:
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
    finally:
        del _injected_failures[f"file:{target}"]


def with_failure_injection(publish):
    """Wrap the method that publishes a commit so that :func:`stopping_at_commit` can inject failures."""

    def publish_or_fail(folder, draft, name):
        commit_counter, fail_at_commit, after_publishing = _injected_failures.get(
            folder.uri, (count(), None, False)
        )
        if next(commit_counter) != fail_at_commit:
            return publish(folder, draft, name)
        if after_publishing:
            publish(folder, draft, name)
        raise RuntimeError("stopped on purpose")

    return publish_or_fail
