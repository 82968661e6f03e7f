from castweave.cli import main

raise SystemExit(main())
