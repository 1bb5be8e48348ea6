"""``python -m millstream``: run a pipeline job (see :mod:`millstream.cli`)."""

import sys

from millstream.cli import main

sys.exit(main())
