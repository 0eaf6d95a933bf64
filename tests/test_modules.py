"""Check for undefined global names, which on a rare code path would otherwise only surface hours into a job."""

import builtins
import importlib
import pkgutil
import symtable
from collections.abc import Iterator
from pathlib import Path

import pytest

import slotcast

MODULES = [
    name
    for _, name, _ in pkgutil.walk_packages(slotcast.__path__, "slotcast.")
    if "__main__" not in name
]


def iter_global_names(scope: symtable.SymbolTable) -> Iterator[str]:
    for child in scope.get_children():
        yield from (
            symbol.get_name() for symbol in child.get_symbols() if symbol.is_global()
        )
        yield from iter_global_names(child)


@pytest.mark.parametrize("name", MODULES)
def test_module_has_no_undefined_globals(name):
    module = importlib.import_module(name)
    used_names = set(
        iter_global_names(
            symtable.symtable(
                Path(module.__file__).read_text(), module.__file__, "exec"
            )
        )
    )
    assert not used_names - vars(module).keys() - vars(builtins).keys()
