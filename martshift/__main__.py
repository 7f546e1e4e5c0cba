import sys

from martshift.cli import main

sys.exit(main())
