import sys

from tenderflow.cli import main

sys.exit(main())
