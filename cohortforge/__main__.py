"""``python -m cohortforge``: see :mod:`cohortforge.cli`."""

import sys

from cohortforge.cli import main

sys.exit(main())
