"""Inject a failure at a specific warehouse write to test job restarts."""

from contextlib import contextmanager
from unittest import mock

from lapsewatch.schemas import Table
from lapsewatch.sources.warehouse import Warehouse


class InjectedFailure(Exception):
    """A made-up failure."""


@contextmanager
def stopping_before(method_name: str, table: Table):
    """Temporarily patch a ``Warehouse`` method to raise ``InjectedFailure`` for ``table``."""
    original_method = getattr(Warehouse, method_name)

    def fail_on_table(warehouse, target, *args, **kwargs):
        if target.name == table.name:
            raise InjectedFailure(table.name)
        return original_method(warehouse, target, *args, **kwargs)

    with mock.patch.object(Warehouse, method_name, fail_on_table):
        yield
