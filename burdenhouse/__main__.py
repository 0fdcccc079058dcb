import sys

from burdenhouse.cli import main

sys.exit(main())
