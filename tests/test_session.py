"""Tests for scoped Spark settings and concurrent step execution."""

import threading

import pytest

from heliolake.session import run_concurrently, scoped_settings

UNSET_CONF_KEY = "spark.sql.files.maxRecordsPerFile"
USER_SET_CONF_KEY = "spark.sql.shuffle.partitions"


def test_scoped_settings_preserve_user_config_and_revert_on_error(spark):
    with pytest.raises(InterruptedError), scoped_settings(
        spark, {UNSET_CONF_KEY: "5", USER_SET_CONF_KEY: "5"}
    ):
        assert (spark.conf.get(UNSET_CONF_KEY), spark.conf.get(USER_SET_CONF_KEY)) == (
            "5",
            "8",
        )
        raise InterruptedError
    assert (
        spark.conf.get(UNSET_CONF_KEY, None),
        spark.conf.get(USER_SET_CONF_KEY),
    ) == (None, "8")


def test_scoped_setting_persists_until_last_thread_exits_scope(spark):
    entry_barrier = threading.Barrier(2, timeout=30)
    first_exited = threading.Event()

    def exit_scope_first():
        with scoped_settings(spark, {UNSET_CONF_KEY: "5"}):
            entry_barrier.wait()
        first_exited.set()

    def read_conf_after_first_exit():
        with scoped_settings(spark, {UNSET_CONF_KEY: "5"}):
            entry_barrier.wait()
            first_exited.wait(timeout=30)
            return spark.conf.get(UNSET_CONF_KEY)

    assert run_concurrently(spark, exit_scope_first, read_conf_after_first_exit) == [
        None,
        "5",
    ]
    assert spark.conf.get(UNSET_CONF_KEY, None) is None


def test_failing_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_nested_scope_keeps_outer_scope_value(spark):
    with scoped_settings(spark, {UNSET_CONF_KEY: "5"}), scoped_settings(
        spark, {UNSET_CONF_KEY: "6"}
    ):
        assert spark.conf.get(UNSET_CONF_KEY) == "5"
    assert spark.conf.get(UNSET_CONF_KEY, None) is None
