import gc
import weakref

from contactloom.llm.workers import LIBRARY_OBJECTS, freeze_library_gc


class ReferenceCycle:
    def __init__(self) -> None:
        self.itself = self


def test_freezes_library_objects_once_and_still_collects_new_garbage():
    try:
        freeze_library_gc()
        assert len(gc.get_objects()) < LIBRARY_OBJECTS < gc.get_freeze_count()
        cycle = ReferenceCycle()
        cycle_ref = weakref.ref(cycle)
        freeze_library_gc()
        del cycle
        gc.collect()
        assert cycle_ref() is None
    finally:
        gc.unfreeze()
