import sys

from quayhouse.cli import main

sys.exit(main())
