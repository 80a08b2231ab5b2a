"""Small jobs spend most of their time waiting for stages to start, so the tests run many at once."""

from concurrent.futures import Future, ThreadPoolExecutor


def run_for_selected_names(request, run) -> dict[str, Future]:
    """Call ``run(name)`` for the ``name`` of every selected test that uses the requesting fixture.

    A failure is raised by that name's future, and so fails only its own test.
    """
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run, name) for name in names}
